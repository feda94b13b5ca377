"""Check that transactions balance and compute account balances from those that do.

Balance checks always use a pre-aggregated sum per transaction. Lines are then matched against the
few unbalanced transactions, so no window or join has to shuffle all lines by transaction id.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    when,
)
from pyspark.sql.types import DecimalType

from crossfoot.defaults import MAX_LISTED_TRANSACTIONS, YEAR
from crossfoot.functions.money import debit_credit_totals, total
from crossfoot.migration.transform import (
    count_account_copies,
    distinct_account_numbers,
    is_valid,
    join_chart,
    with_day,
)
from crossfoot.operators.joins import lookup, selective_lookup
from crossfoot.schemas import BALANCE_TYPE

VALIDATION_COLUMNS = ("transaction_id", "total_debits", "total_credits")


def filter_with_transaction_id(journal: DataFrame) -> DataFrame:
    """Return the lines with a non-null transaction id."""
    return journal.filter(isnotnull("transaction_id"))


def aggregate_transactions(journal: DataFrame) -> DataFrame:
    """Compute debits, credits, their difference and the line count per transaction. Null ids form one group."""
    return with_difference(
        journal.groupBy("transaction_id").agg(
            *debit_credit_totals(), count("*").alias("line_count")
        )
    )


def with_difference(totals: DataFrame) -> DataFrame:
    """Add `difference` (debits minus credits) and select the output columns of `aggregate_transactions`."""
    difference = col("total_debits") - col("total_credits")
    return totals.select(
        *VALIDATION_COLUMNS, difference.alias("difference"), "line_count"
    )


def unbalanced(journal: DataFrame) -> DataFrame:
    """Return the `aggregate_transactions` rows with any nonzero difference, regardless of dates and accounts."""
    return aggregate_transactions(journal).filter(col("difference") != 0)


def build_validation_list(
    unbalanced_transactions: DataFrame, limit: int = MAX_LISTED_TRANSACTIONS
) -> DataFrame:
    """Return the totals of the first `limit` unbalanced transactions, ordered by id."""
    return (
        unbalanced_transactions.select(*VALIDATION_COLUMNS)
        .orderBy("transaction_id")
        .limit(limit)
    )


def get_unbalanced_differences(journal: DataFrame) -> DataFrame:
    """Return only the id and `difference` of unbalanced transactions, which needs one sum instead of two."""
    differences = journal.groupBy("transaction_id").agg(
        F.sum("amount").alias("difference")
    )
    return differences.filter(col("difference") != 0)


def _ids(transactions: DataFrame) -> DataFrame:
    return transactions.select("transaction_id").distinct()


def filter_by_transactions(
    lines: DataFrame, transactions: DataFrame, *, store_candidates: bool = False
) -> DataFrame:
    """Keep the lines whose transaction id is non-null and appears in `transactions`.

    See `selective_lookup` for `store_candidates`.
    """
    return selective_lookup(
        lines,
        _ids(transactions),
        "transaction_id",
        "left_semi",
        store_candidates=store_candidates,
    )


def exclude_transactions(
    lines: DataFrame, transactions: DataFrame, *, store_candidates: bool = False
) -> DataFrame:
    """Drop the lines whose transaction id appears in `transactions`.

    The anti join is null-safe: a null id in `transactions` removes the lines with a null id.
    See `selective_lookup` for `store_candidates`.
    """
    ids = _ids(transactions)
    return selective_lookup(
        lines,
        ids,
        "transaction_id",
        "left_anti",
        null_safe=True,
        store_candidates=store_candidates,
    )


def with_listed_flag(lines: DataFrame, transactions: DataFrame) -> DataFrame:
    """Add an `is_listed` flag that is true for the lines `exclude_transactions` would remove."""
    flagged = selective_lookup(
        lines,
        _ids(transactions).withColumn("is_listed", lit(True)),
        "transaction_id",
        null_safe=True,
    )
    return flagged.withColumn("is_listed", isnotnull("is_listed"))


def fanout_amount() -> Column:
    """Return the line amount multiplied by `copies`, the fan-out of the chart of accounts join."""
    return when(col("copies") > 1, col("copies") * col("amount")).otherwise(
        col("amount")
    )


def balanced_lines(journal: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return all lines, valid or not, of the transactions that balance after the chart of accounts join.

    Unlike `unbalanced`, this includes the fan-out from duplicate account numbers in the chart, because
    it also affects the account balances. Lines without a transaction id are always excluded.
    """
    lines = filter_with_transaction_id(journal)
    weighted = lookup(
        lines, count_account_copies(accounts).filter("copies > 1"), "account_number"
    )
    return exclude_transactions(
        lines,
        get_unbalanced_differences(weighted.withColumn("amount", fanout_amount())),
    )


def summarize_by_year(journal: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute `balances_by_name` over the journal's `balanced_lines`."""
    return balances_by_name(balanced_lines(journal, accounts), accounts)


def balances_by_name(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute the line count and balance (debits minus credits) per year and account name.

    Lines with a null day or an unknown account are excluded, but the rest of their transaction still
    counts. Accounts with the same name are merged. Balances are not carried forward between years.
    """
    amount_type = lines.schema["amount"].dataType
    balance = F.sum("balance")
    if isinstance(amount_type, DecimalType):
        balance = balance.cast(
            DecimalType(min(amount_type.precision + 11, 38), amount_type.scale)
        )
    return (
        with_day(lines)
        .filter(isnotnull("day"))
        .groupBy(F.year("day").alias("year"), "account_number")
        .agg(count("*").alias("lines"), total("amount").alias("balance"))
        .join(accounts.select("account_number", "account_name"), "account_number")
        .groupBy("year", "account_name")
        .agg(F.sum("lines").alias("line_count"), balance.alias("final_balance"))
    )


def summary(journal: DataFrame, accounts: DataFrame, year: int = YEAR) -> DataFrame:
    """Compute the final balance per account name from the valid lines of balanced transactions."""
    return summarize_with_counts(journal, accounts, year).drop("line_count")


def summarize_with_counts(
    journal: DataFrame, accounts: DataFrame, year: int = YEAR
) -> DataFrame:
    """Return `summary` plus `line_count`, which tells incremental updates when to drop an account name."""
    return summarize_by_year(journal, accounts).filter(col("year") == year).drop("year")


def merge_summaries(
    *summaries: DataFrame, without: DataFrame | None = None
) -> DataFrame:
    """Sum `summarize_with_counts` results by account name, subtract `without` and drop names with no lines left."""
    parts = list(summaries)
    if without is not None:
        parts.append(
            without.withColumns(
                {name: -col(name) for name in ("line_count", "final_balance")}
            )
        )
    return (
        reduce(DataFrame.unionByName, parts)
        .groupBy("account_name")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("final_balance").cast(BALANCE_TYPE).alias("final_balance"),
        )
        .filter(col("line_count") != 0)
    )


def build_transaction_headers(
    journal: DataFrame, accounts: DataFrame, year: int = YEAR
) -> DataFrame:
    """Derive one header row per transaction: line and account counts, date range, totals and invalid line count."""
    return (
        join_chart(with_day(journal), distinct_account_numbers(accounts))
        .groupBy("transaction_id")
        .agg(
            count("*").alias("line_count"),
            count_distinct("account_number").alias("account_count"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            *debit_credit_totals(),
            count_if(~is_valid(year)).alias("invalid"),
        )
        .withColumn("is_balanced", col("total_debits") == col("total_credits"))
        .withColumn("invalid_lines", col("invalid"))
        .drop("invalid")
    )
