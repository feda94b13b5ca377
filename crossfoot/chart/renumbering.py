"""Mapping of retired account numbers to their replacements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from crossfoot.migration.transform import distinct_account_numbers, join_chart
from crossfoot.operators.joins import lookup
from crossfoot.operators.lineage import checkpoint
from crossfoot.operators.paths import resolve_chains


def resolve_mappings(mappings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Resolve each old account number to a number in the chart, using the latest mapping at each hop.

    `status` is "resolved", "dead_end" or "cycle". `final_number` and `hops` are null unless resolved.
    """
    known_accounts = checkpoint(distinct_account_numbers(accounts))
    edges = (
        mappings.dropna(subset=["old_number", "new_number"])
        .groupBy(col("old_number").alias("account_number"))
        .agg(F.max(struct("mapped_at", "new_number"))["new_number"].alias("target"))
    )
    edges = checkpoint(
        join_chart(edges, known_accounts).withColumnRenamed("account_number", "source")
    )
    terminal_nodes = (
        resolve_chains(edges.filter(~col("is_known")))
        .union(edges.filter("is_known").select("source", "source", lit(0)))
        .toDF("old_number", "account_number", "hops")
    )
    is_resolved = col("is_known")
    status = (
        when(is_resolved, "resolved")
        .when(isnull("account_number"), "cycle")
        .otherwise("dead_end")
    )
    return join_chart(terminal_nodes, known_accounts).select(
        "old_number",
        status.alias("status"),
        when(is_resolved, col("account_number")).alias("final_number"),
        when(is_resolved, col("hops")).alias("hops"),
    )


def remap_accounts(
    journal: DataFrame, mappings: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Replace retired account numbers with current ones, returning exactly one row per input line.

    Adds `original_number` and `outcome` ("current", "remapped" or "unresolved").
    """
    remapped_accounts = resolve_mappings(mappings, accounts).filter(col("hops") > 0)
    account_lookup = (
        remapped_accounts.select("old_number", "final_number", lit("remapped"))
        .union(
            distinct_account_numbers(accounts).select(
                "account_number", "account_number", lit("current")
            )
        )
        .toDF("original_number", "final_number", "outcome")
    )
    lines = journal.withColumn("original_number", col("account_number"))
    return (
        lookup(lines, checkpoint(account_lookup), "original_number")
        .withColumn("account_number", coalesce("final_number", "account_number"))
        .fillna({"outcome": "unresolved"})
        .drop("final_number")
    )
