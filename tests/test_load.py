"""Test loading CSV files into the store. All malformed files here are synthetic test data."""

import csv
import datetime
import random
from decimal import Decimal
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.types import DecimalType, StringType

from crossfoot.catalog import QUERIES
from crossfoot.errors import LoadError, SchemaError
from crossfoot.migration.balances import summary
from crossfoot.plans.load import (
    REJECTED_FILES,
    REJECTED_RECORDS,
    ensure_loaded,
    load,
    read_chart,
    receive_csv,
)
from crossfoot.schemas import JOURNAL_COLUMNS
from crossfoot.sources.deliveries import CsvRules
from crossfoot.sources.store import Store
from tests.small_ledger import (
    ACCOUNTS,
    JOURNAL,
    JOURNAL_HEADER,
    EXPECTED_SUMMARY,
    write_delivery,
)
from tests.support import LARGE_DATA_CONF, assert_same_rows, make_dataframe, settings


@pytest.fixture
def loaded(store, tmp_path):
    load(store, receive_csv(store, *write_delivery(tmp_path / "first"), strict=True))
    return store


def assert_store_matches_small_ledger(store):
    assert_same_rows(store.accounts.read(), ACCOUNTS)
    assert_same_rows(
        store.journal.lines(),
        make_dataframe(store.spark, "journal_entries", JOURNAL).select(
            *JOURNAL_COLUMNS
        ),
    )


def test_load_is_idempotent(loaded, tmp_path):
    load(loaded, receive_csv(loaded, *write_delivery(tmp_path)))
    assert_store_matches_small_ledger(loaded)


def test_load_uses_per_file_headers_and_quarantines_malformed_input(store, tmp_path):
    accounts_path, journal_dir = write_delivery(tmp_path, [])
    header = "\ufeffamount,memo,account_number,transaction_date,transaction_id"
    lines = [header, "", '1.005,"a,b",10.0,x,NA', "abc,,1,x,1"]
    Path(journal_dir, "reordered.csv").write_text("\r\n".join(lines), encoding="utf-8")
    Path(journal_dir, "refused.csv").write_text("transaction_id,amount\n1,2\n")
    load(store, receive_csv(store, accounts_path, journal_dir))
    assert_same_rows(store.journal.lines(), [(None, "x", 10, Decimal("1.01"))])
    assert_same_rows(
        store.table(REJECTED_RECORDS).read(),
        [
            ("refused.csv", 2, "1,2", "bad_header"),
            ("reordered.csv", 4, "abc,,1,x,1", "bad_amount"),
        ],
    )
    assert_same_rows(
        store.table(REJECTED_FILES).read(),
        [("refused.csv", ["transaction_id", "amount"], "bad_header")],
    )


@pytest.mark.parametrize(
    "name, text, error",
    [
        ("journal/more.csv", f"{JOURNAL_HEADER}\n1,2024-01-01,10,abc", LoadError),
        ("journal/more.csv", "only,a,header", LoadError),
        ("journal/_march.csv", f"{JOURNAL_HEADER}\n1,2024-01-01,10,1", LoadError),
        ("journal/more.csv", "", LoadError),
        ("accounts.csv", "number,account_name\n10,Bank", SchemaError),
        ("accounts.csv", "account_number,account_name\nten,Bank", LoadError),
        ("accounts.csv", "account_number,account_name\n10,Bank,London", LoadError),
    ],
)
def test_failed_strict_load_preserves_existing_tables(
    loaded, tmp_path, name, text, error
):
    paths = write_delivery(tmp_path, JOURNAL[:2])
    (tmp_path / name).write_text(text)
    with pytest.raises(error):
        load(loaded, receive_csv(loaded, *paths, strict=True))
    assert_store_matches_small_ledger(loaded)


def test_every_file_is_loaded_or_rejected(store, tmp_path):
    accounts_path, journal_dir = write_delivery(tmp_path, [])
    valid_csv = f"{JOURNAL_HEADER}\n1,2024-01-01,10,1"
    rejected_files = {
        "_march.csv": valid_csv,
        ".old/x.csv": valid_csv,
        "zero.csv": "",
        "mark.csv": "\ufeff",
    }
    for name, text in {
        "north/a b.csv": valid_csv,
        "_SUCCESS": "",
        **rejected_files,
    }.items():
        Path(journal_dir, name).parent.mkdir(exist_ok=True)
        Path(journal_dir, name).write_text(text, encoding="utf-8")
    load(store, receive_csv(store, accounts_path, journal_dir))
    assert_same_rows(
        store.journal.read().select("file_name", "line_no"), [("north/a b.csv", 2)]
    )
    expected_rejections = zip(
        rejected_files, ["hidden_name", "hidden_name", "empty", "empty"], strict=True
    )
    assert_same_rows(
        store.table(REJECTED_FILES).read().drop("header"), expected_rejections
    )


def test_empty_directory_raises_and_preserves_existing_tables(loaded, tmp_path):
    accounts_path, _ = write_delivery(tmp_path)
    (tmp_path / "nothing").mkdir()
    with pytest.raises(LoadError, match="no readable file"):
        load(loaded, receive_csv(loaded, accounts_path, str(tmp_path / "nothing")))
    assert_store_matches_small_ledger(loaded)


def test_extra_columns_are_preserved_and_catalog_queries_run_on_store(
    spark, store, tmp_path
):
    accounts_path, journal_dir = write_delivery(tmp_path)
    extra_header = "posted_at,source_system,account_name,Amount,day,code\n"
    record = "77,2024-03-01,10,0,2024-03-31 23:30,till,other,NA,2024-03-02,007"
    Path(journal_dir, "wide.csv").write_text(f"{JOURNAL_HEADER},{extra_header}{record}")
    load(
        store,
        receive_csv(
            store,
            accounts_path,
            journal_dir,
            CsvRules(extra_columns="infer", text_columns=("code",)),
        ),
    )
    extra_columns_df = store.sql(
        "SELECT account_name, Amount_2, day, code FROM journal_entries WHERE source_system = 'till'"
    )
    assert_same_rows(
        extra_columns_df, [("other", None, datetime.date(2024, 3, 2), "007")]
    )
    assert_same_rows(QUERIES["account_summary"](spark, store.path), EXPECTED_SUMMARY)
    by_source_df = QUERIES["quality_by_source_month"](spark, store.path).filter(
        "level = 'source_month'"
    )
    assert_same_rows(
        by_source_df.select("source_system", "posting_month"),
        [(None, None), ("till", "2024-03")],
    )


@pytest.mark.parametrize("session", [{}, LARGE_DATA_CONF])
def test_multiline_option_handles_file_splits_and_unmatched_quotes(
    spark, store, tmp_path, session
):
    rng, (accounts_path, journal_dir) = random.Random(0), write_delivery(tmp_path, [])
    fragments = ["a", ",", '"', "\n", "\r\n", "\r", "\\", "\uffff", "1,x,10,5,b"]
    memos = list(
        enumerate(
            "".join(rng.choices(fragments, k=rng.randint(1, 8))) for _ in range(200)
        )
    )
    with open(f"{journal_dir}/memos.csv", "w", newline="", encoding="utf-8") as file:
        file.write(f'{JOURNAL_HEADER},memo\r\n0,x,10,1,a 5" nail\r\n')
        csv.writer(file).writerows((txn_id, "x", 10, 1, memo) for txn_id, memo in memos)
        file.write('0,x,10,1,"never closed\r\n')
    with settings(spark, {**session, "spark.sql.files.maxPartitionBytes": 900}):
        load(
            store,
            receive_csv(
                store,
                accounts_path,
                journal_dir,
                CsvRules(multiline=True, extra_columns="text"),
            ),
        )
    assert_same_rows(store.journal.read().select("transaction_id", "memo"), memos)
    assert_same_rows(
        store.table(REJECTED_RECORDS).read().select("reason"), [("bad_quoting",)] * 2
    )


def test_read_chart_preserves_account_names_verbatim(spark, tmp_path):
    path = tmp_path / "accounts.csv"
    records = ['"a, ""b""\r\nc\\",1.0', "NA,NA", '"",3', ",4", " caf\u00e9 ,5"]
    path.write_bytes(
        "\n".join(["\ufeffaccount_name,account_number", *records]).encode()
    )
    expected = [
        (1, 'a, "b"\r\nc\\'),
        (None, "NA"),
        (3, ""),
        (4, None),
        (5, " caf\u00e9 "),
    ]
    assert_same_rows(read_chart(spark, str(path)), expected)


def test_load_supports_string_keys_and_custom_decimal_scale(store, tmp_path):
    journal_rows = [(line[0] and f"T-{line[0]}", *line[1:]) for line in JOURNAL] + [
        ("T-10", "2024-01-01", 50, "0.001")
    ]
    rules = CsvRules(key_type=StringType(), amount_type=DecimalType(18, 3))
    load(
        store,
        receive_csv(store, *write_delivery(tmp_path, journal_rows), rules, strict=True),
    )
    assert_same_rows(
        summary(store.journal.read(), store.accounts.read()), EXPECTED_SUMMARY
    )


def test_ensure_loaded_only_loads_incomplete_store(spark, loaded, tmp_path):
    store = Store(spark.newSession(), loaded.path)
    assert not ensure_loaded(
        store, lambda: pytest.fail("a complete store needs no offer")
    )
    assert_store_matches_small_ledger(store)
    store.accounts.drop()
    assert ensure_loaded(
        store, partial(receive_csv, store, *write_delivery(tmp_path, JOURNAL[:2]))
    )
    assert store.journal.read().count() == 2
