"""Select conversation branches from reply trees using only Spark SQL functions.

Pointer jumping with self-joins doubles each message's ancestor distance until every leaf has the length
and score of its path from the root. The branches are ranked, and the jump tables from those passes
expand only the selected ones into messages. A tree of depth d takes log2(d) passes in each phase. No
pass includes message text, and a message is pruned from later passes once no descendant needs it.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    desc,
    inline,
    lit,
    nanvl,
    row_number,
    shiftright,
    struct,
    try_divide,
    try_subtract,
    when,
    zeroifnull,
)

from crossfoot.operators.joins import checkpoint_with_size, lookup
from crossfoot.operators.lineage import checkpoint, observing
from crossfoot.operators.ordering import with_row_number


class ConversationFilter:
    """A filter for conversations whose rows satisfy an aggregate condition. Falsy if none match."""

    def __init__(self, rows: DataFrame, condition: Column):
        flagged = rows.groupBy("conv_id").agg(condition.alias("is_member"))
        self._ids, self._bytes = checkpoint_with_size(
            flagged.filter("is_member").select("conv_id")
        )

    def __bool__(self) -> bool:
        return self._bytes > 0

    def inside(self, rows: DataFrame) -> DataFrame:
        """Return the rows of matching conversations."""
        return lookup(
            rows,
            self._ids,
            "conv_id",
            "left_semi",
            null_safe=True,
            table_bytes=self._bytes,
        )

    def outside(self, rows: DataFrame) -> DataFrame:
        """Return the rows of non-matching conversations."""
        return lookup(
            rows,
            self._ids,
            "conv_id",
            "left_anti",
            null_safe=True,
            table_bytes=self._bytes,
        )


def build_reply_chains(turns: DataFrame) -> DataFrame:
    """Convert linear conversations (conv_id, integer turn, role, text) to messages that reply to the previous one.

    Each row becomes a message. Rows are ordered by turn, then role, then text, with nulls first,
    and rows with a null conv_id form one conversation. Other columns are ignored.

    Consecutive turns are reused as message ids, so those rows need no shuffle. Only conversations with gaps,
    duplicate turns or null turns are renumbered, in slices that distribute even a very large one across tasks.
    """
    rows = turns.select(
        "conv_id", col("turn").cast("long").alias("turn"), "role", "text"
    )
    count = F.count("*")
    turn_range = try_subtract(F.max("turn"), F.min("turn"))
    if irregular := ConversationFilter(
        rows, (count_distinct("turn") < count) | ~turn_range.eqNullSafe(count - 1)
    ):
        renumbered = with_row_number(
            irregular.inside(rows), ["conv_id"], ["turn", "role", "text"]
        )
        rows = irregular.outside(rows).union(
            checkpoint(renumbered.select("conv_id", "position", "role", "text"))
        )
    return rows.withColumnRenamed("turn", "message_id").withColumns(
        {
            "parent_id": try_subtract("message_id", lit(1)),
            "score": lit(None).cast("double"),
        }
    )


def message_fields(*extra_cols: str) -> Column:
    """Build a struct of parent_id, score and `extra_cols`. Deduplication keeps the smallest struct per message id."""
    return struct(
        "parent_id",
        nanvl(col("score").cast("double"), lit(None)).alias("score"),
        *extra_cols,
    )


def select_best_branches(messages: DataFrame, top_k: int | None = 1) -> DataFrame:
    """Return the messages on each conversation's `top_k` best root-to-leaf paths, or on all paths if it is None.

    `messages` has conv_id, message_id, parent_id and score. The result has one row per message of a
    path: conv_id, leaf_id, branch_score, position (0 at the root) and message_id.

    A branch's score is the mean of its message scores, ignoring nulls and NaN. Unscored branches rank
    last, and ties go to the longer branch and then to the smaller leaf id. A message whose parent is null
    or missing is a root. Messages with a null id, and those in or descended from a cycle, are excluded.
    Duplicate ids resolve to the row with the smallest `message_fields`. A null conv_id is a regular key.
    """
    nodes = _build_nodes(messages)
    paths, jumps = _compute_root_paths(nodes)
    branches = paths.join(
        nodes.select(col("above").alias("node")).distinct(), "node", "left_anti"
    )
    if top_k is not None:
        rank_window = Window.partitionBy("node.conv_id").orderBy(
            desc("branch_score"), desc("length"), "node"
        )
        # Spark applies this limit in each task before the shuffle, so a tree with many leaves does not cause skew.
        branches = branches.withColumn("rank", row_number().over(rank_window)).filter(
            col("rank") <= top_k
        )
    return _expand_branches(branches, jumps).select(
        "node.conv_id", "leaf_id", "branch_score", "position", "node.message_id"
    )


def _build_nodes(messages: DataFrame) -> DataFrame:
    """Deduplicate messages into rows of `node` key (conv_id, message_id), parent key (`above`) and score."""

    def node_key(id_col: str) -> Column:
        typed_id = col(id_col).cast(messages.schema["message_id"].dataType)
        return when(
            typed_id.isNotNull(), struct("conv_id", typed_id.alias("message_id"))
        )

    return checkpoint(
        messages.filter(col("message_id").isNotNull())
        .groupBy("conv_id", "message_id")
        .agg(F.min(message_fields()).alias("message"))
        .select(
            node_key("message_id").alias("node"),
            node_key("message.parent_id").alias("above"),
            "message.score",
        )
    )


def _compute_root_paths(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return the `length` and `branch_score` of each root-to-node path, along with the jump tables.

    The k-th jump table maps each sufficiently deep node to its ancestor 2^k levels up, in column `above`.
    """
    is_active = col("above").isNotNull()
    score = col("score")
    sums = {
        "length": lit(1).cast("long"),
        "scored": score.isNotNull().cast("long"),
        "total": zeroifnull(score),
    }
    paths = nodes.select(
        "node", "above", *(value.alias(name) for name, value in sums.items())
    )
    finished, jumps = [paths.filter(~is_active)], []
    prev_count = None
    active_count = paths.filter(is_active).count()
    # In a tree, at least one path reaches its root in every pass. If none does, the rest lead into cycles.
    while active_count not in (0, prev_count):
        active = paths.filter(is_active)
        jumps.append(active.select("node", "above"))
        ancestors = paths.join(
            active.select(col("above").alias("node")).distinct(), "node", "left_semi"
        )
        ancestors, size_bytes = checkpoint_with_size(ancestors)
        ancestor_lookup = ancestors.select(
            col("node").alias("above"), struct("above", *sums).alias("further")
        )
        doubled = lookup(
            active, ancestor_lookup, "above", table_bytes=size_bytes
        ).select(
            "node",
            "further.above",
            *((col(name) + zeroifnull(f"further.{name}")).alias(name) for name in sums),
        )
        doubled, metrics = observing(
            checkpoint, doubled, F.count("above").alias("open")
        )
        finished.append(doubled.filter(~is_active))
        paths = doubled.union(ancestors.filter(~is_active))
        prev_count = active_count
        active_count = metrics["open"]
    mean_score = F.round(try_divide("total", "scored"), 12).alias("branch_score")
    return reduce(DataFrame.union, finished).select("node", "length", mean_score), jumps


def _expand_branches(branches: DataFrame, jumps: list[DataFrame]) -> DataFrame:
    """Expand each branch into one row per node, with its `position`.

    Expansion of a branch starts at the longest jump that fits it. Each pass then halves the gaps between its nodes.
    """
    position = col("position")
    cols = [
        col("node.message_id").alias("leaf_id"),
        "branch_score",
        "node",
        (col("length") - 1).alias("position"),
    ]
    leaves = checkpoint(branches.select(*cols))
    expanded = leaves.limit(0)
    for power, jump_table in reversed(list(enumerate(jumps))):
        ancestor = struct(
            col("above").alias("node"), (position - 2**power).alias("position")
        )
        expanded = checkpoint(
            lookup(
                expanded.union(leaves.filter(shiftright(position, power) == 1)),
                jump_table,
                "node",
            )
            .select(
                "leaf_id",
                "branch_score",
                inline(array(struct("node", position), ancestor)),
            )
            .filter(position >= 0)
        )
    return expanded.union(leaves.filter(position == 0))
