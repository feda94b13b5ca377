"""Detection of duplicate lines, duplicate transactions and reversals.

Transactions are compared by fingerprint, so their lines are never collected or self-joined.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, negate

from crossfoot.functions.fingerprints import fingerprint
from crossfoot.functions.money import debit, zero_if_null, total
from crossfoot.migration.balances import filter_with_transaction_id
from crossfoot.migration.transform import with_day
from crossfoot.operators.joins import lookup
from crossfoot.operators.lineage import checkpoint
from crossfoot.operators.ordering import pair_by_position
from crossfoot.schemas import JOURNAL_COLUMNS, TOTAL_TYPE


def find_duplicate_lines(journal: DataFrame) -> DataFrame:
    """Return one row per duplicated (id, raw date, account, amount), with the excess amount the duplicates add."""
    return (
        journal.groupBy(*JOURNAL_COLUMNS)
        .agg(
            count("*").alias("copies"),
            F.min("posted_at").alias("first_posted_at"),
            F.max("posted_at").alias("last_posted_at"),
        )
        .filter(col("copies") > 1)
        .select(
            *JOURNAL_COLUMNS,
            "copies",
            (zero_if_null("amount") * (col("copies") - 1))
            .cast(TOTAL_TYPE)
            .alias("excess_amount"),
            "first_posted_at",
            "last_posted_at",
        )
    )


def find_duplicate_transactions(journal: DataFrame) -> DataFrame:
    """Return transactions whose lines (day, account, amount) exactly match those of a transaction with a lower id."""
    transactions = checkpoint(
        with_day(filter_with_transaction_id(journal))
        .groupBy("transaction_id")
        .agg(
            fingerprint("day", "account_number", "amount").alias("content"),
            count("*").alias("line_count"),
            total(debit()).alias("total_debits"),
        )
    )
    duplicate_groups = (
        transactions.groupBy("content")
        .agg(
            F.min("transaction_id").alias("original_id"), count("*").alias("group_size")
        )
        .filter(col("group_size") > 1)
    )
    return (
        lookup(transactions, checkpoint(duplicate_groups), "content", "inner")
        .filter(col("transaction_id") != col("original_id"))
        .select(
            "transaction_id", "original_id", "group_size", "line_count", "total_debits"
        )
    )


def find_reversal_pairs(journal: DataFrame) -> DataFrame:
    """Return pairs of transactions that post exactly opposite amounts to the same accounts.

    Null and zero amounts are ignored. Candidates are matched one-to-one in ascending id order.
    `line_count` and `total_debits` come from the transaction with the lower id.
    """
    content_hash = col("content")
    reversal_hash = col("mirror")
    transactions = (
        filter_with_transaction_id(journal)
        .filter(col("amount") != 0)
        .groupBy("transaction_id")
        .agg(
            count("*").alias("line_count"),
            total(debit()).alias("total_debits"),
            fingerprint("account_number", "amount").alias("content"),
            fingerprint("account_number", negate("amount")).alias("mirror"),
        )
        .filter(content_hash != reversal_hash)
        .withColumns(
            {
                "either_way": least(content_hash, reversal_hash),
                "is_lesser": content_hash < reversal_hash,
            }
        )
        .drop("content", "mirror")
    )
    first = least("left", "right")
    second = greatest("left", "right")
    return pair_by_position(
        transactions, ["either_way"], "is_lesser", ["transaction_id"]
    ).select(
        first["transaction_id"].alias("first_id"),
        second["transaction_id"].alias("second_id"),
        first["line_count"].alias("line_count"),
        first["total_debits"].alias("total_debits"),
    )
