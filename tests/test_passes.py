"""Tests for the number of journal scans during loads and runs, using synthetic ledgers."""

from pathlib import Path
from unittest import mock

import pytest

from crossfoot.definitions import load_definition
from crossfoot.migration import quality
from crossfoot.plans.load import REJECTED_RECORDS, Ledger, ingest_journal
from crossfoot.plans.migrate import migrate
from crossfoot.plans.queries import run_cutover
from crossfoot.plans.runs import Run
from crossfoot.sources import deliveries
from crossfoot.sources.store import JournalTable, Table
from tests.small_ledger import ACCOUNTS, JOURNAL, JOURNAL_HEADER
from tests.support import (
    LARGE_DATA_CONF,
    BROADCAST_THRESHOLD_KEY,
    assert_matches_sql,
    assert_same_rows,
    with_row_counter,
    make_dataframe,
    get_physical_plan,
    settings,
    write_export,
)
from tests.test_migrate import LENIENT_SETTINGS, StopsInSummary

# The chart of accounts fits under this broadcast threshold, but a list of 100 transactions does not.
LOW_BROADCAST_THRESHOLD_CONF = {BROADCAST_THRESHOLD_KEY: "1k"}
ONE_SIDED_LINES = [(number, "2024-01-01", 10, 1) for number in range(100, 200)]
LINES = [*JOURNAL, *JOURNAL, *ONE_SIDED_LINES, *ONE_SIDED_LINES]


@pytest.fixture
def lines_read(spark, monkeypatch):
    """Return an accumulator that counts the rows read from any journal table."""
    counter = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        JournalTable, "read", lambda table: with_row_counter(Table.read(table), counter)
    )
    return counter


def test_cutover_detects_hot_keys_without_extra_journal_scan(
    spark, tmp_path, lines_read
):
    corrections = [
        (txn_id, 1, line_no, "2024-02-01", 20, 2, False)
        for txn_id, *_ in ONE_SIDED_LINES
        for line_no in (1, 2)
    ]
    redelivered_lines = [
        JOURNAL_HEADER,
        *(f"{txn_id},2024-03-01,10,3" for txn_id, *_ in ONE_SIDED_LINES),
    ]
    export_dir = write_export(
        tmp_path / "export",
        accounts=ACCOUNTS,
        journal_entries=LINES,
        journal_corrections=corrections,
        journal_csv=[
            ("late.csv", line_no, text)
            for line_no, text in enumerate(redelivered_lines, start=1)
        ],
    )
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        summary = run_cutover(spark, export_dir, str(tmp_path / "out"))
    assert_matches_sql(summary, export_dir, load_definition("run_cutover"))
    assert summary.first().passed
    assert lines_read.value <= 12 * len(LINES)


# Each raw CSV record, paired with its expected (transaction_id, related_id, memo).
VALID_RECORDS = [
    ('1,2024-01-01,10,5,7,"two\r\n""lines"""', (1, 7, 'two\r\n"lines"')),
    ("1,2024-01-01,10,-5,NA, x ", (1, None, " x ")),
    ("1,2024-01-01,10,-5,NA, x ", (1, None, " x ")),
    ("NA,NA,NA,NA,NA,NA", (None, None, None)),
]
# Synthetic malformed records. The non-numeric related_id is in a rejected record, so it must not
# cause that column to be inferred as a string.
MALFORMED_RECORDS = [
    ('2,2024-01-01,10,abc,word,"a\nb"', "bad_amount"),
    ("3,2024-01-01", "field_count"),
]


@pytest.mark.parametrize("session", [{}, LARGE_DATA_CONF])
@pytest.mark.parametrize(
    "sound, damaged",
    [(VALID_RECORDS, MALFORMED_RECORDS), (VALID_RECORDS, []), ([], [])],
)
def test_load_parses_each_record_once(
    spark, store, tmp_path, monkeypatch, sound, damaged, session
):
    parse_counter = spark.sparkContext.accumulator(0)
    original_parse = deliveries.parse_journal
    monkeypatch.setattr(
        deliveries,
        "parse_journal",
        lambda *args: with_row_counter(original_parse(*args), parse_counter),
    )
    path = tmp_path / "journal.csv"
    path.write_bytes(
        "\n".join(
            [
                f"{JOURNAL_HEADER},related_id,memo",
                *(text for text, _ in sound + damaged),
            ]
        ).encode()
    )
    rules = deliveries.CsvRules(
        multiline=True, extra_columns="infer", text_columns=("memo",)
    )
    with settings(spark, session):
        store.journal.replace(ingest_journal(store, str(path), rules))
    assert_same_rows(
        store.journal.read().select("transaction_id", "related_id", "memo"),
        [row for _, row in sound],
    )
    assert_same_rows(
        store.table(REJECTED_RECORDS).read().select("line_text", "reason"), damaged
    )
    assert parse_counter.value == len(sound + damaged)


def test_resumed_run_reports_row_counts_without_scanning_outputs(
    spark, store, tmp_path, lines_read
):
    accounts = make_dataframe(
        spark, "accounts", [*ACCOUNTS, (30, "two\r\n\nlines"), (31, ""), (None, None)]
    )
    ledger = Ledger(
        accounts,
        make_dataframe(spark, "journal_entries", [*LINES, (None, None, None, None)]),
    )
    with mock.patch.object(
        quality, "clean", wraps=quality.clean
    ) as clean_spy, pytest.raises(OSError, match="disk full"):
        migrate(StopsInSummary.new(store, str(tmp_path)), lambda: ledger)
    assert not clean_spy.called
    run = migrate(Run.latest(store, str(tmp_path)), lambda: ledger)
    # Six scans: the row count, the balance checks, and the transformed, invalid, summary and clean outputs.
    assert lines_read.value == 6 * ledger.journal.count()

    overview = Run.latest(store, str(tmp_path)).stage_overview()
    assert "FileScan" not in get_physical_plan(overview)
    output_names = ("journal", "transformed", "validation", "summary", "report")
    assert [row.row_count for row in overview.collect()] == [
        run.output(name).count() for name in output_names
    ]


def test_empty_journal_reports_zero_row_counts(spark, store, tmp_path):
    ledger = Ledger(
        make_dataframe(spark, "accounts", []),
        make_dataframe(spark, "journal_entries", []),
    )
    run = migrate(Run.new(store, str(tmp_path)), lambda: ledger)
    assert_same_rows(run.stage_overview().select("row_count"), [(0,)] * 5)


def test_outputs_are_recounted_when_modified_or_missing_logged_count(
    spark, store, tmp_path
):
    ledger = Ledger(
        make_dataframe(spark, "accounts", ACCOUNTS),
        make_dataframe(spark, "journal_entries", JOURNAL),
    )
    run = migrate(Run.new(store, str(tmp_path)), lambda: ledger, LENIENT_SETTINGS)
    store.journal.append(ledger.journal)
    Path(run.folder, "summary", "part-more.csv").write_text(
        "account_name,final_balance\nTips,1.00\n"
    )
    Path(run.report_dir, "_SUCCESS").unlink()
    run.log.latest("wrote transformed").facts.pop("rows", None)
    expected_counts = [
        ("load", 40),
        ("transform", 20),
        ("validate", 3),
        ("summary", 5),
        ("report", 0),
    ]
    assert_same_rows(run.stage_overview().drop("attempt"), expected_counts)
