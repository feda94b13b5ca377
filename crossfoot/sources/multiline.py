"""Reassemble CSV records with line breaks in quoted fields, without reading each file in a single task.

Only lines with an unpaired quote can start or end a multiline record. These boundary lines are rare
and are paired in order. A boundary line that cannot start a record always ends outside a quoted field,
so pairing resets after it. This prevents a stray quote from corrupting the rest of the file.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    collect_list,
    explode,
    isnotnull,
    isnull,
    sequence,
    shiftright,
    sort_array,
    struct,
)

from crossfoot.functions.csv_fields import ends_inside_field, has_unpaired_quote
from crossfoot.operators.joins import lookup
from crossfoot.operators.lineage import checkpoint
from crossfoot.operators.ordering import with_running_totals, with_row_number

# A quote left open for more lines than this is treated as malformed, and its line is rejected as usual.
_MAX_LINES = 1_000_000
# The range join between lines and records uses bins of 2^6 line numbers as a join key.
_BLOCK_BITS = 6


def join_continued_lines(lines: DataFrame) -> DataFrame:
    """Merge each multiline record into one row with its first line's number. Input numbering must be consecutive."""
    line_no = col("line_no")
    text = col("line_text")
    blocks = sequence(shiftright("first", _BLOCK_BITS), shiftright("last", _BLOCK_BITS))
    lines_with_ranges = lookup(
        lines.withColumn("block", shiftright(line_no, _BLOCK_BITS)),
        checkpoint(_find_multiline_records(lines).withColumn("block", explode(blocks))),
        ["file_name", "block"],
        where=line_no.between(col("first"), col("last")),
    )
    record_text = array_join(
        sort_array(collect_list(struct(line_no, text)))["line_text"], "\n"
    )
    merged_records = (
        lines_with_ranges.filter(isnotnull("first"))
        .groupBy("file_name", "first")
        .agg(record_text)
    )
    return (
        lines_with_ranges.filter(isnull("first"))
        .select("file_name", line_no, text)
        .union(merged_records)
    )


def _find_multiline_records(lines: DataFrame) -> DataFrame:
    """Return the `first` and `last` line numbers of each multiline record."""
    text = col("line_text")
    reset_flag = col("restarts")
    boundary_lines = lines.filter(has_unpaired_quote(text)).select(
        "file_name", "line_no", (~ends_inside_field(text)).cast("int").alias("restarts")
    )
    segments = with_running_totals(
        checkpoint(boundary_lines), ["file_name"], ["line_no"], {"stretch": reset_flag}
    )
    segments = segments.withColumn("stretch", col("stretch") - reset_flag)
    return (
        with_row_number(segments, ["file_name", "stretch"], ["line_no"])
        .groupBy("file_name", "stretch", ceil(col("position") / 2))
        .agg(F.min("line_no").alias("first"), F.max("line_no").alias("last"))
        .filter((col("last") - col("first")).between(1, _MAX_LINES))
        .select("file_name", "first", "last")
    )
