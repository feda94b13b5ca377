"""Tests that repairs fix only the data errors they target, using synthetic faulty records."""

from crossfoot.plans.queries import repair_impact, repair_journal
from tests.small_ledger import ACCOUNTS
from tests.support import assert_same_rows, make_dataframe, write_export

DAY, NOON = "2024-03-05", "2024-03-05T12:00"

UNCHANGED_LINES = [
    # A valid transaction that contains two identical lines.
    *[(1, f"{DAY}T10:00Z", 10, 5)] * 2,
    (1, DAY, 20, -10),
    # Invalid lines that cannot be repaired.
    *[(2, "pending", 98, 1)] * 2,
    (None,),
    # The valid offsetting lines for the transactions in FAULTY_LINES.
    *((txn_id, DAY, 20, -txn_id, NOON) for txn_id in (3, 4, 5, 6)),
]
FAULTY_LINES = [
    (3, "03/05/2024", 10, 3),
    (4, DAY, 91, 4),
    (5, DAY, 10, 5),
    (5, DAY, 10, 5),
    (None, DAY, 10, 6, NOON),
]
REPAIRED_LINES = [
    (3, DAY, 10, 3),
    (4, DAY, 10, 4),
    (5, DAY, 10, 5),
    (6, DAY, 10, 6, NOON),
]
ACCOUNT_MAPPINGS = [(91, 92), (92, 10), (10, 20), (98, 99)]


def write_faulty_export(export_dir):
    return write_export(
        export_dir,
        journal_entries=UNCHANGED_LINES + FAULTY_LINES,
        accounts=ACCOUNTS,
        account_mappings=ACCOUNT_MAPPINGS,
    )


def test_repair_modifies_only_faulty_lines(spark, tmp_path):
    expected = make_dataframe(
        spark, "journal_entries", UNCHANGED_LINES + REPAIRED_LINES
    )
    assert_same_rows(repair_journal(spark, write_faulty_export(tmp_path)), expected)


def test_each_repair_step_fixes_one_transaction(spark, tmp_path):
    impact_df = repair_impact(spark, write_faulty_export(tmp_path))
    assert_same_rows(
        impact_df.select("step", "total_records", "invalid_records", "valid_records"),
        [(0, 15, 5, 5), (1, 15, 4, 6), (2, 15, 3, 7), (3, 15, 3, 9), (4, 14, 3, 11)],
    )


def test_empty_journal_passes_quality_gate_at_every_step(spark, empty):
    assert_same_rows(
        repair_impact(spark, empty).select("total_records", "passed"), [(0, True)] * 5
    )
