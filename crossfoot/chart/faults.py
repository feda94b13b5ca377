"""Data quality checks for chart of accounts issues that distort migration results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    some,
    struct,
)

from crossfoot.functions.money import zero_if_null, total
from crossfoot.functions.text import normalize_name, is_blank
from crossfoot.migration.transform import distinct_account_numbers, with_day
from crossfoot.operators.joins import lookup
from crossfoot.operators.lineage import checkpoint
from crossfoot.operators.similarity import (
    find_single_edit_pairs,
    with_deletion_variants,
)
from crossfoot.schemas import BALANCE_TYPE


def _with_line_counts(accounts: DataFrame, journal: DataFrame) -> DataFrame:
    """Add a `journal_lines` count to a DataFrame with one row per account number."""
    line_counts = journal.groupBy("account_number").agg(
        count("*").alias("journal_lines")
    )
    return accounts.join(line_counts, "account_number", "left").withColumn(
        "journal_lines", zero_if_null("journal_lines")
    )


def audit_chart(accounts: DataFrame, journal: DataFrame) -> DataFrame:
    """Count chart rows and journal lines per account number, and flag blank or shared names.

    Duplicate account numbers cause join fan-out (`extra_lines`), and the summary merges
    accounts that share a name, including a null name.
    """
    non_null_accounts = accounts.filter(isnotnull("account_number"))
    name_flags = non_null_accounts.groupBy("account_name").agg(
        (F.min("account_number") != F.max("account_number")).alias("is_shared")
    )
    account_stats = (
        lookup(non_null_accounts, name_flags, "account_name", null_safe=True)
        .groupBy("account_number")
        .agg(
            count("*").alias("chart_rows"),
            count_distinct("account_name").alias("name_count"),
            some(isnull("account_name") | is_blank("account_name")).alias(
                "has_blank_name"
            ),
            some("is_shared").alias("shares_name"),
        )
    )
    extra_lines = col("journal_lines") * (col("chart_rows") - 1)
    return _with_line_counts(account_stats, journal).withColumn(
        "extra_lines", extra_lines
    )


def find_unknown_accounts(journal: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the journal's account numbers that are missing from the chart, with usage statistics.

    `likely_number` is the most frequently used number in the chart that differs in exactly one character.
    """
    known_accounts = checkpoint(distinct_account_numbers(accounts))
    unmatched_lines = lookup(
        journal.filter(isnotnull("account_number")),
        known_accounts,
        "account_number",
        "left_anti",
    )
    unknown_accounts = checkpoint(
        with_day(unmatched_lines)
        .groupBy("account_number")
        .agg(
            count("*").alias("line_count"),
            count_distinct("transaction_id").alias("transaction_count"),
            total("amount").alias("net_amount"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
        )
    )
    number_str = col("account_number").cast("string")
    top_candidates = (
        with_deletion_variants(_with_line_counts(known_accounts, journal), number_str)
        .groupBy("gap", "rest")
        .agg(F.min(struct(-col("journal_lines"), "account_number")).alias("favourite"))
    )
    best_matches = (
        lookup(
            with_deletion_variants(unknown_accounts, number_str),
            checkpoint(top_candidates),
            ["gap", "rest"],
            "inner",
        )
        .groupBy("account_number")
        .agg(F.min("favourite")["account_number"].alias("likely_number"))
    )
    return unknown_accounts.join(best_matches, "account_number", "left")


def find_similar_names(summary: DataFrame) -> DataFrame:
    """Find pairs of near-duplicate names in an account summary.

    Names match if their normalized forms are within edit distance 1. `combined_balance` sums both balances.
    """
    names = checkpoint(
        summary.filter(isnotnull("account_name")).select(
            normalize_name("account_name").alias("text"),
            struct("account_name", "final_balance").alias("one"),
        )
    ).filter(col("text") != "")
    duplicate_names = names.groupBy("text").count().filter(col("count") > 1)
    similar_pairs = (
        find_single_edit_pairs(names)
        .withColumn("distance", lit(1))
        .union(duplicate_names.select("text", "text", lit(0)))
    )
    is_canonical_pair = (col("distance") == 1) | (col("one") < col("two"))
    left_matches = lookup(names, checkpoint(similar_pairs), "text", "inner")
    return lookup(
        left_matches,
        names.toDF("other", "two"),
        "other",
        "inner",
        where=is_canonical_pair,
    ).select(
        least("one.account_name", "two.account_name").alias("name_a"),
        greatest("one.account_name", "two.account_name").alias("name_b"),
        "distance",
        (col("one.final_balance") + col("two.final_balance"))
        .cast(BALANCE_TYPE)
        .alias("combined_balance"),
    )
