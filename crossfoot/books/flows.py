"""Money flows between accounts."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from crossfoot.functions.money import total
from crossfoot.migration.balances import (
    filter_with_transaction_id,
    filter_by_transactions,
    exclude_transactions,
)
from crossfoot.operators.joins import lookup, split_for_grouping
from crossfoot.operators.lineage import checkpoint, observing
from crossfoot.operators.page_rank import page_rank
from crossfoot.session import get_shuffle_partitions, estimate_num_partitions

# Transactions with more lines than this are split into tiles of about this many accounts per side.
_TILE_SIZE = 256


def compute_account_flows(journal: DataFrame, tile_size: int = _TILE_SIZE) -> DataFrame:
    """Compute the flow amount and transaction count for each (credit account, debit account) pair.

    Within each balanced transaction, amounts are netted per account, and each net credit is
    allocated pro rata across the debited accounts. Each such pair is an output row, so a single
    transaction never explodes into more pairs than the output has rows.
    """
    lines = (
        filter_with_transaction_id(journal)
        .filter(col("amount") != 0)
        .select("transaction_id", "account_number", "amount")
    )
    is_large = col("lines") > tile_size
    large_transactions, metrics = observing(
        lambda transactions: checkpoint(transactions.filter(is_large)),
        _sizes(lines),
        total("lines", ~is_large).alias("ordinary_lines"),
    )
    num_partitions = estimate_num_partitions(
        journal.sparkSession, metrics["ordinary_lines"]
    )
    untiled_parties = _group_parties_by_transaction(
        exclude_transactions(lines, large_transactions), num_partitions
    )
    tiled_parties = _group_parties_by_tile(
        filter_by_transactions(lines, large_transactions), tile_size
    )
    flow_amount = -col("sender.net") * col("receiver.net") / col("received")
    return (
        untiled_parties.unionByName(tiled_parties)
        .withColumn("sender", explode("senders"))
        .withColumn("receiver", explode("receivers"))
        .groupBy(
            col("sender.account_number").alias("credit_account"),
            col("receiver.account_number").alias("debit_account"),
        )
        .agg(
            F.sum(flow_amount).alias("flow_amount"),
            count("*").alias("transaction_count"),
        )
    )


def _sizes(lines: DataFrame) -> DataFrame:
    """Count the `lines` per transaction. A larger journal increases the task count rather than the task size."""
    splits = split_for_grouping(lines.select("transaction_id"), "transaction_id")
    return reduce(
        DataFrame.union,
        (
            split.groupBy("transaction_id").agg(count("*").alias("lines"))
            for split in splits
        ),
    )


def _total_received() -> Column:
    """Build the `received` aggregate: the sum of a transaction's positive net amounts, or null if it is unbalanced."""
    return when(F.sum("net") == 0, total("net", col("receives")).cast("double")).alias(
        "received"
    )


def _net_by_account(lines: DataFrame) -> DataFrame:
    return (
        lines.groupBy("transaction_id", "account_number")
        .agg(F.sum("amount").alias("net"))
        .filter(col("net") != 0)
        .withColumn(
            "party", struct("account_number", col("net").cast("double").alias("net"))
        )
        .withColumn("receives", col("net") > 0)
    )


def _group_parties_by_transaction(lines: DataFrame, num_partitions: int) -> DataFrame:
    """Return one row per balanced transaction with its `senders`, `receivers` and total `received`, in one shuffle."""
    is_receiver = col("receives")
    return (
        _net_by_account(lines.repartition(num_partitions, "transaction_id"))
        .groupBy("transaction_id")
        .agg(
            collect_list(when(~is_receiver, col("party"))).alias("senders"),
            collect_list(when(is_receiver, col("party"))).alias("receivers"),
            _total_received(),
        )
        .filter(isnotnull("received"))
    )


def _group_parties_by_tile(lines: DataFrame, tile_size: int) -> DataFrame:
    """Like `_group_parties_by_transaction`, but return one row per (sender block, receiver block) tile."""
    net_amounts = checkpoint(_net_by_account(lines))
    is_receiver = col("receives")
    grid_shapes = net_amounts.groupBy("transaction_id").agg(
        ceil(count_if(~is_receiver) / tile_size).alias("rows"),
        ceil(count_if(is_receiver) / tile_size).alias("columns"),
        _total_received(),
    )
    parties = lookup(
        net_amounts,
        checkpoint(grid_shapes.filter(isnotnull("received"))),
        "transaction_id",
        "inner",
    )

    def build_blocks(
        side: DataFrame, output_col: str, hash_axis: str, replication_axis: str
    ) -> DataFrame:
        block_id = pmod(xxhash64("account_number"), col(f"{hash_axis}s")).alias(
            hash_axis
        )
        return (
            side.groupBy("transaction_id", "received", f"{replication_axis}s", block_id)
            .agg(collect_list("party").alias(output_col))
            .withColumn(
                replication_axis,
                explode(sequence(lit(0), col(f"{replication_axis}s") - 1)),
            )
        )

    senders = build_blocks(parties.filter(~is_receiver), "senders", "row", "column")
    receivers = build_blocks(
        parties.filter(is_receiver), "receivers", "column", "row"
    ).drop("received")
    tile_keys = ["transaction_id", "row", "column"]
    # Tiles are small in bytes but compute-heavy, so fix the partition count instead of deriving it from data size.
    num_partitions = get_shuffle_partitions(lines.sparkSession)
    tiles = senders.repartition(num_partitions, *tile_keys).join(
        receivers.repartition(num_partitions, *tile_keys).hint("merge"), tile_keys
    )
    return tiles.select("transaction_id", "senders", "receivers", "received")


def rank_accounts(flows: DataFrame) -> DataFrame:
    """Compute each account's PageRank (weighted by transaction count), in-degree and out-degree in the flow graph."""
    edges = checkpoint(
        flows.select("credit_account", "debit_account", "transaction_count")
        .toDF("source", "target", "weight")
        .dropna()
    )
    degrees = (
        edges.select(posexplode(array("source", "target")).alias("end", "node"))
        .groupBy("node")
        .agg(
            count_if(col("end") == 1).alias("senders"),
            count_if(col("end") == 0).alias("receivers"),
        )
    )
    return (
        page_rank(edges)
        .join(degrees, "node")
        .withColumnRenamed("node", "account_number")
    )
