"""Directed graph traversal to any depth. Each iteration doubles the path length covered."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from crossfoot.functions.money import zero_if_null
from crossfoot.operators.joins import lookup, measure_bytes
from crossfoot.operators.lineage import checkpoint


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Resolve each source in `edges` (source, target; one row per source) to its terminal node.

    Returns source, `target` (the first node with no outgoing edge) and `hops`. Both `target` and `hops`
    are null if the chain leads into a cycle.
    """
    paths = checkpoint(
        edges.select(
            "source", "target", lit(1).alias("hops"), lit(False).alias("ended")
        )
    )
    unresolved_count = paths.count()
    size = measure_bytes(paths)
    while unresolved_count:
        next_paths = paths.toDF("target", "next_target", "next_hops", "next_ended")
        paths = checkpoint(
            lookup(paths, next_paths, "target", table_bytes=size).select(
                "source",
                coalesce("next_target", "target").alias("target"),
                (col("hops") + zero_if_null("next_hops")).alias("hops"),
                coalesce("next_ended", lit(True)).alias("ended"),
            )
        )
        previous_count = unresolved_count
        unresolved_count = paths.filter(~col("ended")).count()
        # Each iteration resolves at least the shortest remaining acyclic path, so no progress means only cycles remain.
        if unresolved_count == previous_count:
            break
    is_resolved = col("ended")
    return paths.select(
        "source",
        *(when(is_resolved, col(name)).alias(name) for name in ("target", "hops")),
    )


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return the distinct (source, target) pairs connected by a path in `edges`, excluding self-pairs.

    The result has one row per node and ancestor, so it suits hierarchies rather than dense graphs.
    Cycles and multiple paths between two nodes are allowed.
    """
    # After k iterations, `pairs` holds all pairs at distance <= 2^k, and `is_farthest` flags those at exactly 2^k.
    direct_edges = (
        edges.select("source", "target").filter("source <> target").distinct()
    )
    pairs = checkpoint(direct_edges.withColumn("is_farthest", lit(True)))
    while not (frontier := pairs.filter("is_farthest").drop("is_farthest")).isEmpty():
        extended = lookup(
            pairs.withColumnRenamed("target", "via"),
            frontier.toDF("via", "target"),
            "via",
            "inner",
        )
        pairs = checkpoint(
            pairs.withColumn("is_farthest", lit(False))
            .unionByName(extended.drop("via").filter("source <> target"))
            .groupBy("source", "target")
            .agg(F.min("is_farthest").alias("is_farthest"))
        )
    return pairs.drop("is_farthest")
