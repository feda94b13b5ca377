"""Tests for accounting reports and controls against hand-calculated results for the small ledger."""

import datetime
from decimal import Decimal

import pytest

from crossfoot.catalog import QUERIES
from crossfoot.sources.store import Store
from tests.small_ledger import ACCOUNTS, JOURNAL, JOURNAL_HEADER
from tests.support import assert_same_rows, write_export

ACCOUNT_TYPES = [
    (10, "asset"),
    (20, " Income"),
    (30, "expense"),
    (31, "expense"),
    (40, "asset"),
    (40, "equity"),
]
# The January sale is restated to 80 in March and to 90 the following year. Transaction 8 is cancelled.
CORRECTIONS = [
    (1, 1, 1, "2024-01-01", 10, 80, False, "2024-03-31T23:59"),
    (1, 1, 2, "2024-01-01", 20, -80, False, "2024-04-01T00:00"),
    (1, 2, 1, "2024-01-01", 10, 90, False, "2025-02-01"),
    (1, 2, 2, "2024-01-01", 20, -90, False, "2025-02-01"),
    (8, 1, 1, None, None, None, True, "2025-02-01"),
]
JOURNAL_CSV_LINES = [
    JOURNAL_HEADER,
    "1,2024-01-01,20,-100",
    "1,2024-01-01,10,100",
    "3,2024-03-01,10,60",
    "11,2024-03-01,10,2",
]


def to_decimals(*amounts):
    return tuple(map(Decimal, map(str, amounts)))


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = write_export(
        tmp_path_factory.mktemp("small"),
        accounts=ACCOUNTS,
        journal_entries=JOURNAL,
        account_types=ACCOUNT_TYPES,
        journal_corrections=CORRECTIONS,
        journal_csv=[
            ("late.csv", line_number, line)
            for line_number, line in enumerate(JOURNAL_CSV_LINES, start=1)
        ],
    )
    return lambda query_name, *args: QUERIES[query_name](spark, data_dir, *args)


def test_control_totals(run):
    actual_df = (
        run("control_totals")
        .filter("account_number IN (10, 20, 99)")
        .drop("extra_lines", "extra_amount")
    )
    expected = [
        to_decimals(10, 10, 203.70, 2, 55, 2, 79, 6, 69.70),
        to_decimals(20, 4, -200, 1, -40, 1, -60, 2, -100),
        to_decimals(99, 1, -25, 1, -25, 0, 0, 0, 0),
    ]
    assert_same_rows(actual_df, expected)


def test_trial_balance(run):
    expected = [
        to_decimals(10, 40, 125, 55.30, 109.70),
        to_decimals(20, -40, 0, 100, -140),
        to_decimals(30, 0, 30.30, 0, 30.30),
        to_decimals(31, 0, 20, 0, 20),
        to_decimals(40, 0, 5, 0, 5),
        to_decimals(50, 0, 0, 0, 0),
    ]
    assert_same_rows(run("trial_balance").drop("account_name"), expected)


def test_opening_entries_include_balancing_line_with_null_account(run):
    debit_credit_by_account = {
        10: (109.70, 0),
        20: (0, 140),
        30: (30.30, 0),
        31: (20, 0),
        40: (5, 0),
        None: (0, 25),
    }
    expected = [
        (datetime.date(2025, 1, 1), account, *to_decimals(*amounts))
        for account, amounts in debit_credit_by_account.items()
    ]
    assert_same_rows(run("opening_entries").drop("account_name"), expected)


def test_cutover_delta(run):
    actual_df = run("cutover_delta").select(
        "transaction_id", "account_number", "debit_amount", "credit_amount", "action"
    )
    removed_lines = [(1, 10, 100, 0), (1, 20, 0, 100), (8, 40, 5, 0), (8, 10, 0, 5)]
    assert_same_rows(
        actual_df,
        [
            (1, 10, 90, 0, "add"),
            (1, 20, 0, 90, "add"),
            *((*line, "remove") for line in removed_lines),
        ],
    )


def test_reconcile_redelivery(run):
    expected = [
        (1, "same", 2, 2, 0, 0, 0),
        (3, "changed", 1, 2, 1, 2, 50),
        (11, "new", 1, 0, 1, 0, 2),
    ]
    assert_same_rows(run("reconcile_redelivery"), expected)


def test_suspense_postings(run):
    expected = [
        (3, datetime.date(2024, 3, 1), 0, 10),
        (5, datetime.date(2024, 5, 1), 0, 25),
    ]
    assert_same_rows(run("suspense_postings"), expected)


def test_open_item_aging(run):
    aged_balances = {
        10: ("debit", 69.70),
        20: ("credit", 100),
        30: ("debit", 30.30),
        31: ("debit", 20),
    }
    expected = [
        (account, side, *to_decimals(amount, 0, 0, 0, amount))
        for account, (side, amount) in aged_balances.items()
    ]
    assert_same_rows(run("open_item_aging"), [*expected, (40, "debit", 5, 5, 0, 0, 0)])


def test_average_daily_balance(run):
    # The bank balance is 100 for February 1-28 and 50 on the 29th. In December it is 74.70 until 5 is paid on the 31st.
    actual_df = run("average_daily_balance").filter(
        "account_number <= 20 AND month IN (2, 12)"
    )
    expected = [
        to_decimals(10, 2, 98.28, 50, 100, 0),
        to_decimals(10, 12, 74.54, 69.70, 74.70, 0),
        to_decimals(20, 2, -100, -100, -100, 29),
        to_decimals(20, 12, -100, -100, -100, 31),
    ]
    assert_same_rows(actual_df, expected)


def test_financial_statements(run):
    expected = [
        to_decimals(1, 100, 0, 100, 140, 0, 0, 0, 140, 0),
        to_decimals(2, 0, 50, -50, 90, 0, 0, 0, 90, 0),
        to_decimals(12, 0, 0, 0, 109.70, 5, 0, 0, 89.70, 25),
    ]
    assert_same_rows(
        run("financial_statements").filter("month IN (1, 2, 12)"), expected
    )


def test_restatement_is_included_only_after_all_lines_arrive(run):
    actual_df = run("restated_balances").filter(
        "account_number = 20 AND month BETWEEN 2 AND 4"
    )
    assert_same_rows(
        actual_df,
        [(20, 2, -100, -90, 10), (20, 3, 0, -90, -90), (20, 4, -80, -90, -10)],
    )


def test_close_year_is_idempotent_and_includes_prior_closes(spark, run, tmp_path):
    closing_table = Store(spark, str(tmp_path)).table("closing_entries")
    run("close_year", str(tmp_path), 2023, 70)
    for _ in range(2):
        actual_df = run("close_year", str(tmp_path), 2024, 70)
    expected = [
        (10, "asset", *to_decimals(109.70, 0, 109.70)),
        (20, "income", -100, 100, 0),
        (30, "expense", *to_decimals(30.30, -30.30, 0)),
        (31, "expense", 20, -20, 0),
        (40, "unclassified", 5, 0, 5),
        (50, "unclassified", 0, 0, 0),
        (70, "equity", *to_decimals(-40, -49.70, -89.70)),
    ]
    assert_same_rows(actual_df, expected)
    posted_totals_df = (
        closing_table.read()
        .groupBy("transaction_id", "transaction_date")
        .agg({"amount": "sum"})
    )
    assert_same_rows(posted_totals_df, [(10, "2023-12-31", 0), (11, "2024-12-31", 0)])
    assert closing_table.read().count() == 6


def test_close_year_assigns_unused_id_when_max_long_is_in_use(spark, tmp_path):
    journal = [
        (transaction_id, "2024-01-01", *line)
        for transaction_id in (2**63 - 1, 2**63 - 2)
        for line in ((10, 1), (20, -1))
    ]
    data_dir = write_export(
        tmp_path / "export",
        accounts=ACCOUNTS,
        journal_entries=journal,
        account_types=ACCOUNT_TYPES,
    )
    QUERIES["close_year"](spark, data_dir, str(tmp_path))
    assert (
        Store(spark, str(tmp_path))
        .table("closing_entries")
        .read()
        .first()
        .transaction_id
        == 2**63 - 3
    )
