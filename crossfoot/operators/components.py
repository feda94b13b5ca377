"""Connected components of an undirected graph.

Each task merges the edges in its partition into local components. Nodes that appear in several
partitions connect those components, forming a smaller, contracted graph that is solved recursively.
Nodes are ranked by hash, so each level shrinks the graph by a constant factor on average, regardless
of its diameter. Range partitioning spreads the edges of a high-degree node across tasks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when, xxhash64

from crossfoot.operators.joins import checkpoint_with_size, lookup
from crossfoot.operators.lineage import checkpoint, observing

# A task needs about 150 bytes of memory per edge.
_EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = _EDGES_PER_TASK
) -> DataFrame:
    """Return one row per `node` in `edges`, labelled with a representative node of its `component`.

    `edges` has bigint columns `source` and `target`. Self-loops and edges with a null endpoint are ignored.
    """
    edges, edge_count = _orient_edges(edges)
    edges_per_core = -(
        -edge_count // edges.sparkSession.sparkContext.defaultParallelism
    )
    return _compute_components(
        edges, edge_count, max(2, min(edges_per_task, edges_per_core))
    )


def _compute_components(
    edges: DataFrame, edge_count: int, edges_per_task: int
) -> DataFrame:
    if edge_count <= edges_per_task:
        return _find_local_components(edges.coalesce(1)).toDF("node", "component")
    partitioned_edges = edges.repartitionByRange(
        -(-edge_count // edges_per_task), "source", "target"
    )
    # A node occurs at most once per task, which bounds the size of each window partition.
    min_root = F.min("root").over(Window.partitionBy("node"))
    local_components = checkpoint(
        _find_local_components(partitioned_edges).withColumn("component", min_root)
    )
    labels = local_components.select("node", "component").distinct()

    contracted_edges, contracted_count = _orient_edges(
        local_components.select(
            col("root").alias("source"), col("component").alias("target")
        )
    )
    if not contracted_count:
        return labels
    merged, merged_bytes = checkpoint_with_size(
        _compute_components(contracted_edges, contracted_count, edges_per_task).toDF(
            "component", "merged"
        )
    )
    relabelled = lookup(labels, merged, "component", table_bytes=merged_bytes)
    return relabelled.select("node", coalesce("merged", "component").alias("component"))


def _orient_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Orient edges from higher to lower rank, drop self-loops and duplicates, and return them with their count."""
    is_oriented = xxhash64("source") > xxhash64("target")
    source, target = col("source"), col("target")
    oriented = edges.filter(source != target).select(
        when(is_oriented, source).otherwise(target).alias("source"),
        when(is_oriented, target).otherwise(source).alias("target"),
    )
    checkpointed, metrics = observing(
        checkpoint, oriented.distinct(), count("*").alias("links")
    )
    return checkpointed, metrics["links"]


def _find_local_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to the lowest-ranked node (`root`) of its component within each partition."""

    # A nested function is pickled by value, so the executors do not need this package installed.
    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        source, target, *ranks = (
            column.to_numpy() for column in pa.Table.from_batches(batches).columns
        )
        nodes, first_indices, endpoints = np.unique(
            np.r_[source, target], return_index=True, return_inverse=True
        )
        rank_order = np.argsort(np.concatenate(ranks)[first_indices], kind="stable")
        nodes = nodes[rank_order]
        endpoints = np.argsort(rank_order)[endpoints].reshape(2, -1)

        root = np.arange(len(nodes))
        while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while (root[root] != root).any():
                root = root[root]
            endpoints = root[endpoints]
        yield pa.record_batch({"node": nodes, "root": nodes[root]})

    ranked_edges = edges.select(
        "source",
        "target",
        xxhash64("source").alias("source_rank"),
        xxhash64("target").alias("target_rank"),
    )
    return ranked_edges.mapInArrow(label_partition, "node bigint, root bigint")
