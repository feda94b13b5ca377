r"""Format conversations as training text and parse them back, using only Spark SQL functions.

A turn consists of `<|role|>`, a newline, the text, `</s>` and a newline. In roles and texts, backslashes
are doubled and a backslash is inserted after the first character of each control token: `<|`, `|>`, `<s>`,
`</s>`, `[INST]` and `[/INST]`. This escaping is lossless and prevents message text from ending a turn or
impersonating another role.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    bool_or,
    col,
    collect_list,
    concat,
    count,
    decode,
    encode,
    floor,
    length,
    lit,
    octet_length,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zeroifnull,
)

from crossfoot.functions.evaluation import let
from crossfoot.llm.batches import text_or_empty
from crossfoot.llm.reply_trees import (
    ConversationFilter,
    select_best_branches,
    message_fields,
)
from crossfoot.operators.joins import checkpoint_with_size, lookup
from crossfoot.operators.ordering import with_running_totals

TRAINED_ROLE = "assistant"
# Paths with more code points than this are split across rows, so no task has to hold one entirely in memory.
ROW_CHARS = 2**24

_MESSAGE = ["conv_id", "message_id"]
_PATH = ["conv_id", "leaf_id"]
_ROLE_START = "<|"
_ROLE_END = "|>\n"
_TURN_END = "</s>\n"
_ESCAPE_PATTERN = r"\\|<(?=\||/?s>)|\|(?=>)|\[(?=/?INST\])"


def escape(text: Column) -> Column:
    """Escape backslashes and control tokens in the text."""
    return regexp_replace(text, _ESCAPE_PATTERN, r"$0\\")


def unescape(text: Column) -> Column:
    """Reverse `escape` to restore the original text."""
    return regexp_replace(text, r"\\(.)", "$1")


def format_conversations(
    messages: DataFrame, keep: int | None = 1, row_chars: int = ROW_CHARS
) -> DataFrame:
    """Format each path chosen by `select_best_branches` using the `role` and `text` of its messages.

    The output columns are conv_id, leaf_id, branch_score, start, formatted, loss_spans and is_whole.
    `loss_spans` is the loss mask: the (start, end) of each assistant text in `formatted`, as zero-based,
    end-exclusive code point offsets. A null role or text is treated as an empty string.

    Each row holds the turns that start within one chunk of `row_chars` code points, and `start` is the
    row's code point offset in the path. A typical path fits in a single row, with `is_whole` set to true.
    """
    branches = select_best_branches(messages, keep)
    contents = messages.select(
        *_MESSAGE, message_fields("role", "text").alias("content")
    )
    # Upper bound: escaping at most doubles the text length, and a message appears at most once per selected path.
    message_bytes = sum(
        zeroifnull(octet_length(col(name).cast("string"))).cast("long")
        for name in ("role", "text")
    )
    max_path_chars = F.sum(
        2.0 * message_bytes + len(_ROLE_START + _ROLE_END + _TURN_END)
    )
    large_filter = ConversationFilter(
        messages, max_path_chars * (count("*") if keep is None else keep) > row_chars
    )
    if not large_filter:
        return _format_small(branches, contents)
    small_paths = _format_small(
        large_filter.outside(branches), large_filter.outside(contents)
    )
    return small_paths.unionByName(
        _format_large(
            large_filter.inside(branches), large_filter.inside(contents), row_chars
        )
    )


def _format_small(branches: DataFrame, contents: DataFrame) -> DataFrame:
    """Attach message content, order the turns and aggregate each path with a single shuffle on conv_id."""
    running_window = (
        Window.partitionBy(*_PATH)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        branches.unionByName(contents, allowMissingColumns=True)
        .repartition("conv_id")
        .withColumn("content", F.min("content").over(Window.partitionBy(*_MESSAGE)))
        .filter(col("position").isNotNull())
        .transform(_render_turns)
        .withColumn("turn_end", F.sum("chars").over(running_window))
        .groupBy(*_PATH, "branch_score")
        .agg(*_aggregate_turns())
        .withColumn("is_whole", lit(True))
    )


def _format_large(
    branches: DataFrame, contents: DataFrame, row_chars: int
) -> DataFrame:
    """Format paths by joining on the message key and splitting by cumulative length.

    Unlike `_format_small`, this never requires a whole conversation in one task.
    """
    contents, size_bytes = checkpoint_with_size(
        contents.groupBy(*_MESSAGE).agg(F.min("content").alias("content"))
    )
    turns = _render_turns(
        lookup(
            branches,
            contents,
            _MESSAGE,
            "inner",
            null_safe=True,
            table_bytes=size_bytes,
        )
    )
    is_whole = (F.min("position") == 0) & bool_or(col("message_id") == col("leaf_id"))

    def to_row_offsets(span: Column) -> Column:
        return struct(
            *((span[bound] - col("start")).alias(bound) for bound in ("start", "end"))
        )

    return (
        with_running_totals(turns, _PATH, ["position"], {"turn_end": col("chars")})
        .groupBy(
            *_PATH,
            "branch_score",
            floor((col("turn_end") - col("chars")) / row_chars).alias("stretch"),
        )
        .agg(*_aggregate_turns(), is_whole.alias("is_whole"))
        .withColumn("loss_spans", transform("loss_spans", to_row_offsets))
        .drop("stretch")
    )


def _render_turns(placed: DataFrame) -> DataFrame:
    """Replace `content` with the rendered `turn`, and add `chars`, `header_chars` and `is_trained`."""
    header = concat(
        lit(_ROLE_START), escape(text_or_empty("content.role")), lit(_ROLE_END)
    )
    turn_columns = {
        "turn": concat(header, escape(text_or_empty("content.text")), lit(_TURN_END)),
        "header_chars": length(header),
        "is_trained": col("content.role") == TRAINED_ROLE,
    }
    return (
        placed.withColumns(turn_columns)
        .withColumn("chars", length("turn"))
        .drop("content")
    )


def _aggregate_turns() -> list[Column]:
    """Build the start, formatted and loss_spans aggregates. Requires `turn_end`, each turn's end offset in its path."""
    turn_start = col("turn_end") - col("chars")
    text_end = col("turn_end") - len(_TURN_END)
    span = struct(
        (turn_start + col("header_chars")).alias("start"), text_end.alias("end")
    )
    return [
        F.min(turn_start).alias("start"),
        array_join(
            sort_array(collect_list(struct("position", "turn")))["turn"], ""
        ).alias("formatted"),
        sort_array(collect_list(when(col("is_trained"), span))).alias("loss_spans"),
    ]


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of unescaped (role, text) structs."""

    def parse_turn(rendered_turn: Column) -> Column:
        parts = split(
            substr(rendered_turn, lit(len(_ROLE_START) + 1)), rf"\Q{_ROLE_END}\E", 2
        )
        return struct(
            unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    return transform(
        array_remove(split(formatted, rf"\Q{_TURN_END}\E"), ""), parse_turn
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the text covered by the loss spans, unescaped and concatenated without a separator."""

    # UTF-32 is fixed-width, so a span can be sliced without scanning the text before it. The preceding
    # newline is decoded with the span so that a leading U+FEFF is not mistaken for a byte-order mark.
    def extract_span(encoded: Column, span: Column) -> Column:
        byte_start = (4 * span["start"] - 3).cast("int")
        byte_length = (4 * (span["end"] - span["start"] + 1)).cast("int")
        return unescape(
            substr(decode(substr(encoded, byte_start, byte_length), "UTF-32"), lit(2))
        )

    def concat_spans(encoded: Column) -> Column:
        return array_join(
            transform(loss_spans, lambda span: extract_span(encoded, span)), ""
        )

    return let(encode(formatted, "UTF-32"), concat_spans)
