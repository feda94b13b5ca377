"""Test assigning orphan lines (those with a null transaction ID) to transactions."""

from pyspark.sql.functions import col, isnull, lit, pmod, when, xxhash64

from crossfoot.audit.orphans import regroup_orphans
from crossfoot.migration.balances import (
    get_unbalanced_differences,
    filter_with_transaction_id,
    filter_by_transactions,
)
from crossfoot.sources.export import Export
from tests.support import assert_same_rows, make_dataframe


def make_journal_line(transaction_id, amount, hour):
    return (
        transaction_id,
        "2024-01-01",
        10,
        amount,
        hour and f"2024-01-01T{hour:02d}:00",
        "till",
    )


def test_orphans_are_assigned_by_expected_matching_method(spark):
    journal_rows = [
        *(
            make_journal_line(1, 10, 1),
            make_journal_line(None, -4, 1),
            make_journal_line(None, -6, 1),
        ),
        *(make_journal_line(None, 7, 2), make_journal_line(None, -7, 2)),
        # Two identical orphans with a null posting time; transaction 2 needs only one to balance.
        *(
            make_journal_line(2, 3, 3),
            make_journal_line(None, -3, None),
            make_journal_line(None, -3, None),
        ),
        # These orphans stay unassigned: transaction 1 is already repaired, and 5 was always balanced.
        *(
            make_journal_line(None, -10, 4),
            make_journal_line(5, 0, 5),
            make_journal_line(None, 0, 5),
            (None,),
        ),
    ]
    assignments_df = regroup_orphans(
        make_dataframe(spark, "journal_entries", journal_rows)
    )
    expected = [
        *((amount, 1, "same_posting") for amount in (-4, -6)),
        *((amount, 6, "new_transaction") for amount in (7, -7)),
        (-3, 2, "same_day"),
        *((amount, None, "unassigned") for amount in (-3, -10, 0, None)),
    ]
    assert_same_rows(assignments_df.select("amount", "assigned_id", "method"), expected)


def test_masked_ids_are_recovered_and_repaired_transactions_balance(spark, sample):
    original_df = Export(spark, sample).journal.withColumn(
        "true_id", col("transaction_id")
    )
    keeps_id = pmod(xxhash64("transaction_id", "account_number"), lit(25)) > 0
    masked_df = original_df.withColumn(
        "transaction_id", when(keeps_id, col("transaction_id"))
    )
    assignments_df = regroup_orphans(masked_df)
    orphans_df = masked_df.filter(isnull("transaction_id")).drop("transaction_id")
    assert_same_rows(assignments_df.select(orphans_df.columns), orphans_df)

    id_matches = [
        row.assigned_id == row.true_id
        for row in assignments_df.filter("true_id IS NOT NULL").collect()
    ]
    assert len(id_matches) > 100
    assert sum(id_matches) / len(id_matches) > 0.9

    assigned_lines_df = filter_with_transaction_id(
        assignments_df.selectExpr("assigned_id AS transaction_id", "amount")
    )
    repaired_df = masked_df.select(assigned_lines_df.columns).union(assigned_lines_df)
    assert (
        filter_by_transactions(
            get_unbalanced_differences(repaired_df), assigned_lines_df
        ).collect()
        == []
    )
