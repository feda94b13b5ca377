"""Tests that updates to a stored ledger are idempotent and leave unrelated data unchanged."""

from decimal import Decimal
from pathlib import Path

import pytest

from crossfoot.definitions import load_definition
from crossfoot.errors import SchemaError
from crossfoot.plans import updates
from crossfoot.plans.cutover import Updates, cut_over
from crossfoot.plans.load import Ledger, load, receive_csv
from crossfoot.plans.migrate import MigrationSettings, migrate_csv
from crossfoot.plans.monthly import MonthlyJournal
from crossfoot.schemas import JOURNAL_COLUMNS
from crossfoot.sources.csv_files import infer_csv
from crossfoot.sources.export import Export
from crossfoot.sources.folders import Folder
from crossfoot.streaming.ingest import ingest_file_stream
from tests.small_ledger import ACCOUNTS, JOURNAL, write_delivery
from tests.support import assert_matches_sql, assert_same_rows, make_dataframe


@pytest.fixture
def export(spark, awkward):
    return Export(spark, awkward)


def test_merge_ignores_duplicate_and_stale_corrections(export, store):
    corrections = export.table("journal_corrections")
    store.journal.replace(export.journal.select(*JOURNAL_COLUMNS))
    for batch_df in (corrections, corrections, corrections.filter("revision = 1")):
        updates.merge_into_journal(store, batch_df)
        merged_df = store.journal.read().select(*JOURNAL_COLUMNS, "revision")
        assert_matches_sql(
            merged_df, export.folder, load_definition("merge_corrections")
        )


def test_full_reload_discards_previous_corrections(export, store):
    ledger = Ledger.from_export(export)
    updates.record_revisions(store, export.table("journal_corrections"))
    load(store, ledger)
    assert_same_rows(
        updates.read_corrected_journal(store).select(*JOURNAL_COLUMNS), ledger.journal
    )


def test_insert_is_idempotent_and_quarantines_null_transaction_ids(
    spark, store, tmp_path
):
    def make_journal(rows):
        return make_dataframe(spark, "journal_entries", rows).select(*JOURNAL_COLUMNS)

    store.journal.replace(make_journal(JOURNAL[:1]))
    for _ in range(2):
        updates.insert_new_transactions(
            store, make_journal(JOURNAL), str(tmp_path / "held")
        )
        assert_same_rows(
            store.journal.lines(), make_journal(JOURNAL[:1] + JOURNAL[2:-1])
        )
        assert infer_csv(spark, str(tmp_path / "held")).count() == 1


def make_sale_lines(transaction_id, amount):
    return [
        (transaction_id, "2024-11-01", 10, amount),
        (transaction_id, "2024-11-01", 20, -amount),
    ]


# Transaction 3 is restated so that it balances, and transaction 1 is cancelled.
CORRECTIONS = [
    (3, 1, 1, "2024-03-01", 10, 60, False),
    (3, 1, 2, "2024-03-01", 20, -60, False),
    (1, 1, 1, None, None, None, True),
]


def test_all_jobs_run_in_sequence_on_shared_store(spark, store, tmp_path):
    def make_journal(rows):
        return make_dataframe(spark, "journal_entries", rows).select(*JOURNAL_COLUMNS)

    paths = write_delivery(tmp_path)
    load(store, receive_csv(store, *paths))
    updates.merge_into_journal(
        store, make_dataframe(spark, "journal_corrections", CORRECTIONS)
    )
    updates.insert_new_transactions(
        store,
        make_journal(make_sale_lines(1, 999) + make_sale_lines(20, 1)),
        str(tmp_path / "held"),
    )
    store.journal.append(make_journal(make_sale_lines(21, 2)))
    _, landing_path = write_delivery(tmp_path / "later", make_sale_lines(22, 4))
    ingest_file_stream(store, landing_path).drain(str(tmp_path / "progress"))
    for mismatched_columns in (
        ["* EXCEPT (amount)"],
        ["*", "1 AS other"],
        ["*", "'' AS revision"],
    ):
        with pytest.raises(SchemaError):
            store.journal.append(make_journal([]).selectExpr(*mismatched_columns))

    run = migrate_csv(
        spark,
        *paths,
        str(tmp_path / "out"),
        MigrationSettings(threshold_pct=25),
        store_dir=store.path
    )
    expected = [
        ("Bank", Decimal("36.70")),
        ("Fees", Decimal("50.30")),
        ("Sales", -67),
        (None, 5),
    ]
    assert_same_rows(run.output("summary"), expected)
    lineage_df = (
        store.journal.read()
        .select("transaction_id", "revision", "file_name")
        .distinct()
    )
    lineage_df = lineage_df.filter("transaction_id IN (2, 3, 21, 22)")
    assert_same_rows(
        lineage_df,
        [(2, 0, "lines.csv"), (3, 1, None), (21, 0, None), (22, 0, "lines.csv")],
    )


def test_cutover_is_idempotent_and_does_not_reinsert_cancelled_transactions(
    spark, store, tmp_path
):
    ledger = Ledger(
        make_dataframe(spark, "accounts", ACCOUNTS),
        make_dataframe(spark, "journal_entries", JOURNAL),
    )
    account_changes = [
        (1, 99, "open", "Tips", "2024-01-01"),
        (2, 40, "close", None, "2024-01-01"),
    ]
    _, delivery_path = write_delivery(
        tmp_path,
        make_sale_lines(1, 999)
        + make_sale_lines(2, 999)
        + make_sale_lines(20, 1)
        + make_sale_lines(None, 999),
    )
    late_updates = Updates(
        make_dataframe(spark, "journal_corrections", CORRECTIONS),
        delivery_path,
        make_dataframe(spark, "account_changes", account_changes),
    )
    expected = [
        ("Bank", Decimal("30.70")),
        ("Fees", Decimal("50.30")),
        ("Sales", -61),
        ("Tips", -25),
    ]
    for _ in range(2):
        run = cut_over(
            store, ledger, late_updates, str(tmp_path / "out"), raise_at_gate=False
        )
        assert_same_rows(run.output("summary"), expected)
        assert (run.gate.total_records, run.gate.invalid_records, run.gate.passed) == (
            20,
            4,
            False,
        )


def test_account_upsert_is_idempotent(export, store):
    store.accounts.replace(export.accounts)
    for _ in range(2):
        updates.merge_into_chart(store, export.table("account_changes"))
    assert_matches_sql(
        store.accounts.read(), export.folder, load_definition("upsert_accounts")
    )


def test_summary_refresh_is_idempotent(export, store):
    updates.store_summary(store, export.journal, export.accounts)
    for _ in range(2):
        balance_changes = updates.refresh_summary(
            store, export.journal, export.accounts, export.table("journal_corrections")
        )
    assert_matches_sql(
        balance_changes, export.folder, load_definition("refresh_account_summary")
    )


def test_release_invalid_lines_is_idempotent(export, store):
    for _ in range(2):
        reprocessed_df = updates.release_invalid_lines(
            store, export.journal, export.accounts, export.table("account_changes")
        )
    assert_matches_sql(
        reprocessed_df, export.folder, load_definition("reprocess_invalid_lines")
    )
    assert_same_rows(
        store.table(updates.RELEASED_LINES).read(), reprocessed_df.filter("released")
    )


def test_reload_overwrites_or_clears_only_target_partition(spark, tmp_path):
    def get_other_partition_mtimes():
        part_files = Path(monthly_journal.path).glob("period=*/part-*")
        return {
            part_file: part_file.stat().st_mtime_ns
            for part_file in part_files
            if part_file.parent.name != "period=2024-01"
        }

    journal = make_dataframe(spark, "journal_entries", JOURNAL)
    monthly_journal = MonthlyJournal(spark, str(tmp_path / "months"))
    monthly_journal.write(journal)
    mtimes_before = get_other_partition_mtimes()
    for source_df, expected in [
        (journal.union(journal), [("2024-01", 4, 200, 200)]),
        (journal.limit(0), []),
    ]:
        monthly_journal.reload(source_df, "2024-01")
        assert_same_rows(
            monthly_journal.totals().filter("period = '2024-01'"), expected
        )
    assert get_other_partition_mtimes() == mtimes_before
    with pytest.raises(ValueError, match="yyyy-MM"):
        monthly_journal.reload(journal, "2024-01/..")


@pytest.mark.parametrize("failing_name", ["period=", "_incoming"])
def test_failed_reload_leaves_existing_partition_readable(
    spark, tmp_path, monkeypatch, failing_name
):
    journal = make_dataframe(spark, "journal_entries", JOURNAL)
    monthly_journal = MonthlyJournal(spark, str(tmp_path / "months"))
    monthly_journal.write(journal)
    totals_before = monthly_journal.totals().toArrow()
    original_rename = Folder.rename

    def failing_rename(folder, name, new_name):
        if name.startswith(failing_name):
            raise OSError("made-up crash")
        original_rename(folder, name, new_name)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(Folder, "rename", failing_rename)
        monthly_journal.reload(journal.union(journal), "2024-01")
    assert_same_rows(monthly_journal.totals(), totals_before)
    monthly_journal.reload(journal.union(journal), "2024-01")
    assert_same_rows(
        monthly_journal.totals().filter("period = '2024-01'"),
        [("2024-01", 4, 200, 200)],
    )
