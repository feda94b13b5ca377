"""Test the migration rules against hand-calculated expected values."""

import pytest

from crossfoot.errors import QualityGateError, SchemaError
from crossfoot.migration import balances, controls, quality
from crossfoot.migration.transform import VALID_FLAG_COLUMN, transform
from tests.small_ledger import ACCOUNTS, JOURNAL, EXPECTED_SUMMARY, EXPECTED_UNBALANCED
from tests.support import assert_same_rows, make_dataframe


@pytest.fixture
def accounts(spark):
    return make_dataframe(spark, "accounts", ACCOUNTS)


@pytest.fixture
def journal(spark):
    return make_dataframe(spark, "journal_entries", JOURNAL)


def measure(journal, accounts, threshold_pct=5.0):
    return quality.Gate.measure(
        transform(journal, accounts), balances.unbalanced(journal), threshold_pct
    )


def test_flags_lines_with_invalid_date_or_account(journal, accounts):
    invalid_df = quality.filter_by_validity(transform(journal, accounts), valid=False)
    assert_same_rows(
        invalid_df.select("transaction_id", "account_number"),
        [(4, 10), (4, 20), (5, 99), (6, 10)],
    )


def test_balance_check_is_exact_and_ignores_validity(journal):
    assert_same_rows(
        balances.build_validation_list(balances.unbalanced(journal)),
        EXPECTED_UNBALANCED,
    )


def test_summary_checks_balance_before_validity(journal, accounts):
    assert_same_rows(balances.summary(journal, accounts), EXPECTED_SUMMARY)
    assert_same_rows(
        controls.find_partially_valid_transactions(journal, accounts),
        [(5, 1, 1, sum(total for _, total in EXPECTED_SUMMARY))],
    )


def test_summary_year_is_configurable(journal, accounts):
    assert_same_rows(
        balances.summary(journal, accounts, year=2023), [("Bank", 40), ("Sales", -40)]
    )


def test_summary_is_independent_of_row_order_and_partitioning(spark, accounts):
    shuffled_df = make_dataframe(spark, "journal_entries", JOURNAL[::-1]).repartition(7)
    assert_same_rows(balances.summary(shuffled_df, accounts), EXPECTED_SUMMARY)


def test_quality_gate_reports_metrics_on_failure(journal, accounts):
    gate = measure(journal, accounts)
    assert gate == quality.Gate(20, 4, 13, 20.0, passed=False, threshold_pct=5.0)
    with pytest.raises(QualityGateError, match=r"20\.00%.*5\.0%"):
        gate.enforce()


@pytest.mark.parametrize("lines, passed", [(20, True), (19, False)])
def test_quality_gate_fails_only_when_threshold_is_exceeded(
    spark, accounts, lines, passed
):
    rows = [(1, "2024-01-01", 99 if i == 0 else 10, "1.00") for i in range(lines)]
    assert (
        measure(make_dataframe(spark, "journal_entries", rows), accounts).passed
        is passed
    )


def test_ten_row_limit_applies_only_to_validation_list(spark, accounts):
    journal = make_dataframe(
        spark,
        "journal_entries",
        [(txn_id, "2024-01-01", 10, "1.00") for txn_id in range(1, 13)],
    )
    validation_df = balances.build_validation_list(balances.unbalanced(journal))
    assert_same_rows(
        quality.clean(transform(journal, accounts), validation_df).select(
            "transaction_id"
        ),
        [(11,), (12,)],
    )
    assert quality.migrated_lines(journal, accounts).count() == 0


def test_duplicate_account_number_unbalances_summary_but_not_journal(spark):
    journal = make_dataframe(spark, "journal_entries", JOURNAL[:2])
    accounts = make_dataframe(spark, "accounts", [*ACCOUNTS, (10, "B")])
    assert quality.migrated_lines(journal, accounts).count() == 3
    assert (
        balances.unbalanced(journal).count()
        == balances.summary(journal, accounts).count()
        == 0
    )


def test_balanced_lines_with_null_id_are_migrated_but_not_summarised(spark, accounts):
    journal = make_dataframe(
        spark, "journal_entries", [(None, *line[1:]) for line in JOURNAL[:2]]
    )
    assert quality.migrated_lines(journal, accounts).count() == 2
    assert balances.summary(journal, accounts).count() == 0


@pytest.mark.parametrize("step", [quality.clean, quality.gate_figures])
@pytest.mark.parametrize("column", [VALID_FLAG_COLUMN, "transaction_id"])
def test_schema_error_names_missing_column(journal, accounts, step, column):
    with pytest.raises(SchemaError, match=column):
        step(transform(journal, accounts).drop(column), balances.unbalanced(journal))
