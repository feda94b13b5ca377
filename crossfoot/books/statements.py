"""Trial balance and line-level account reports."""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, row_number, some

from crossfoot.chart.changes import deduplicate_accounts
from crossfoot.defaults import YEAR
from crossfoot.functions.money import (
    credit,
    debit,
    zero_if_null,
    debit_credit_totals,
    signed_amount,
    total,
)
from crossfoot.migration.balances import (
    get_unbalanced_differences,
    filter_with_transaction_id,
    exclude_transactions,
)
from crossfoot.migration.transform import in_year, with_day
from crossfoot.operators.joins import lookup
from crossfoot.operators.lineage import checkpoint, observing
from crossfoot.operators.ordering import with_running_totals
from crossfoot.schemas import ACCOUNTS_SCHEMA, TOTAL_TYPE

_POSTING_ORDER = ("transaction_date", "transaction_id", "amount")
_LINES_PER_TASK = 2_000_000


def _select_postings(clean_lines: DataFrame) -> DataFrame:
    return clean_lines.withColumn("amount", signed_amount()).select(
        "account_number", *_POSTING_ORDER
    )


def get_booked_lines(journal: DataFrame) -> DataFrame:
    """Return the lines of balanced transactions that have an ID, with a `day` column added."""
    lines = filter_with_transaction_id(journal)
    return with_day(exclude_transactions(lines, get_unbalanced_differences(lines)))


def compute_trial_balance(
    journal: DataFrame, accounts: DataFrame, year: int = YEAR
) -> DataFrame:
    """Compute opening balance, debits, credits and closing balance for every account in the chart, even if unused.

    Only lines from `get_booked_lines` are included. Prior-year lines make up the opening balance.
    """
    movements = (
        get_booked_lines(journal)
        .groupBy("account_number")
        .agg(
            total("amount", F.year("day") < year).alias("opening_balance"),
            *debit_credit_totals(in_year(year)),
        )
    )
    closing_balance = (
        col("opening_balance") + col("total_debits") - col("total_credits")
    )
    return (
        deduplicate_accounts(accounts)
        .join(movements, "account_number", "left")
        .withColumns({name: zero_if_null(name) for name in movements.columns[1:]})
        .withColumn("closing_balance", closing_balance.cast(TOTAL_TYPE))
    )


def build_opening_transaction(
    journal: DataFrame, accounts: DataFrame, year: int = YEAR
) -> DataFrame:
    """Build the opening transaction for January 1 after `year`, with one line per non-zero closing balance.

    If the balances do not sum to zero because invalid lines were excluded, a balancing line with a null
    account is added, to be posted to a suspense account.
    """
    closing_balances = checkpoint(
        compute_trial_balance(journal, accounts, year).selectExpr(
            *ACCOUNTS_SCHEMA.names, "closing_balance AS amount"
        )
    )
    suspense_line = closing_balances.agg(
        (-F.sum("amount")).cast(TOTAL_TYPE).alias("amount")
    )
    return (
        closing_balances.unionByName(suspense_line, allowMissingColumns=True)
        .filter(col("amount") != 0)
        .select(
            lit(datetime.date(year + 1, 1, 1)).alias("transaction_date"),
            *ACCOUNTS_SCHEMA.names,
            debit().alias("debit_amount"),
            credit().alias("credit_amount"),
        )
    )


def build_general_ledger(
    clean_lines: DataFrame, lines_per_task: int = _LINES_PER_TASK
) -> DataFrame:
    """Compute each line's position and running balance in its account, ordered by date, transaction and amount.

    Daily totals per account provide each day's starting offsets, so the lines are shuffled only once, by
    account and day. Only skewed account-days with more than `lines_per_task` lines are split further.
    """
    lines = _select_postings(clean_lines)
    day_keys = ["account_number", "transaction_date"]
    sort_keys = _POSTING_ORDER[1:]
    sum_exprs = {"position": lit(1), "running_balance": col("amount")}
    account_window = Window.partitionBy("account_number").orderBy("transaction_date")
    prior_days_window = account_window.rowsBetween(Window.unboundedPreceding, -1)
    daily_totals, metrics = observing(
        checkpoint,
        lines.groupBy(*day_keys)
        .agg(count("*").alias("lines"), F.sum("amount").alias("change"))
        .withColumns(
            {
                f"{name}_before": zero_if_null(F.sum(name).over(prior_days_window))
                for name in ("lines", "change")
            }
        ),
        some(col("lines") > lines_per_task).alias("has_long_days"),
    )

    skewed_days = daily_totals.filter(col("lines") > lines_per_task)
    unskewed_lines = (
        lookup(lines, skewed_days, day_keys, "left_anti")
        if metrics["has_long_days"]
        else lines
    )
    running_window = (
        Window.partitionBy(*day_keys)
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ledger = unskewed_lines.withColumns(
        {name: F.sum(expr).over(running_window) for name, expr in sum_exprs.items()}
    ).join(daily_totals, day_keys)
    if metrics["has_long_days"]:
        ledger = ledger.unionByName(
            with_running_totals(
                lookup(lines, skewed_days, day_keys, "inner"),
                day_keys,
                sort_keys,
                sum_exprs,
            )
        )
    return ledger.select(
        "account_number",
        (col("lines_before") + col("position")).alias("position"),
        *_POSTING_ORDER,
        (col("change_before") + col("running_balance"))
        .cast(TOTAL_TYPE)
        .alias("running_balance"),
    )


def get_largest_lines(clean_lines: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each account's `top_n` non-zero lines by absolute amount, breaking ties by posting order.

    Spark applies rank limits of up to 1,000 before the shuffle, so skewed accounts are not a bottleneck.
    """
    rank_window = Window.partitionBy("account_number").orderBy(
        F.abs("amount").desc(), *_POSTING_ORDER
    )
    return (
        _select_postings(clean_lines)
        .filter(col("amount") != 0)
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .select(
            "account_number", "position", "transaction_id", "transaction_date", "amount"
        )
    )
