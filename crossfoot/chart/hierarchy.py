"""Balance rollups for every level of the reporting hierarchy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode

from crossfoot.functions.money import signed_amount, total
from crossfoot.operators.joins import lookup
from crossfoot.operators.lineage import checkpoint
from crossfoot.operators.paths import transitive_closure
from crossfoot.schemas import BALANCE_TYPE


def roll_up_balances(clean_lines: DataFrame, tree: DataFrame) -> DataFrame:
    """Compute the member count, line count and balance of each node, covering itself and all its descendants.

    A node is counted once per ancestor, even if the hierarchy has multiple paths or cycles.
    Lines are pre-aggregated by account to avoid replicating them at every level of the tree.
    """
    account_totals = checkpoint(
        clean_lines.groupBy(col("account_number").alias("source")).agg(
            count("*").alias("lines"), F.sum(signed_amount()).alias("balance")
        )
    )
    edges = tree.select(
        col("account_number").alias("source"), col("parent_number").alias("target")
    )
    nodes = account_totals.select("source").union(
        edges.select(explode(array("source", "target")))
    )
    closure = transitive_closure(edges).union(
        nodes.dropna().distinct().select("source", "source")
    )
    return (
        lookup(closure, account_totals, "source")
        .groupBy(col("target").alias("account_number"))
        .agg(
            count("*").alias("member_count"),
            total("lines").alias("line_count"),
            total("balance").cast(BALANCE_TYPE).alias("balance"),
        )
    )
