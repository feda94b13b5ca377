"""Validate and profile delivered files before loading. Inputs are numbered lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    get,
    lit,
    nullif,
    posexplode,
    size,
    when,
)

from crossfoot.functions.csv_fields import is_integer, is_number
from crossfoot.functions.fingerprints import fingerprint
from crossfoot.functions.money import zero_if_null
from crossfoot.operators.joins import lookup
from crossfoot.operators.lineage import checkpoint
from crossfoot.operators.ordering import with_row_number
from crossfoot.schemas import JOURNAL_COLUMNS
from crossfoot.sources.deliveries import (
    DEFAULT_RULES,
    CsvRules,
    parse_file_headers,
    split_records,
    count_in_header,
)

# Ordered from narrowest to widest. A column's inferred type is the widest type among its values.
_TYPES = ["empty", "bigint", "double", "string"]


def _with_line_position(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Add each line's 1-based `position` in its file. Only files with gaps in their line numbers are sorted."""
    lines = lookup(
        lines,
        headers.select("file_name", "header_line", "skips_numbers"),
        "file_name",
        "inner",
    )
    position = col("line_no") - col("header_line") + 1
    consecutive = lines.filter(~col("skips_numbers")).withColumn("position", position)
    if headers.filter("skips_numbers").isEmpty():
        return consecutive
    return consecutive.unionByName(
        with_row_number(lines.filter("skips_numbers"), ["file_name"], ["line_no"])
    )


def check_files(lines: DataFrame) -> DataFrame:
    """Return one row per file with its header validation results, record count and the file it duplicates.

    `copy_of` is the lowest file name with identical lines in the same order, or null if that is the file itself.
    """
    headers = parse_file_headers(lines)
    file_stats = checkpoint(
        _with_line_position(lines, headers)
        .groupBy("file_name")
        .agg(
            fingerprint("position", "line_text").alias("content"),
            count_if((col("position") > 1) & (col("line_text") != "")).alias(
                "record_count"
            ),
        )
    )
    originals = file_stats.groupBy("content").agg(F.min("file_name").alias("original"))
    column_counts = {column: count_in_header(column) for column in JOURNAL_COLUMNS}
    missing = concat_ws(
        ",", *(when(count == 0, column) for column, count in column_counts.items())
    )
    duplicated = concat_ws(
        ",", *(when(count > 1, column) for column, count in column_counts.items())
    )
    return headers.join(lookup(file_stats, originals, "content"), "file_name").select(
        "file_name",
        missing.alias("missing_columns"),
        duplicated.alias("repeated_columns"),
        (size("header") - sum(column_counts.values())).alias("extra_columns"),
        "header_ok",
        "record_count",
        nullif("original", "file_name").alias("copy_of"),
    )


def infer_types(lines: DataFrame, rules: CsvRules = DEFAULT_RULES) -> DataFrame:
    """Infer the narrowest type that fits all values in each column, returning one row per file and header position.

    Records with malformed quoting or the wrong field count are excluded. Dates are treated as strings.
    """
    headers = parse_file_headers(lines)
    value = col("value")
    type_rank = (
        when(value.isNull(), _TYPES.index("empty"))
        .when(is_integer(value), _TYPES.index("bigint"))
        .when(is_number(value), _TYPES.index("double"))
        .otherwise(_TYPES.index("string"))
    )
    valid_fields = when(size("fields") == col("width"), col("fields"))
    column_stats = (
        split_records(
            lines,
            headers.select("file_name", "header_line", size("header").alias("width")),
        )
        .select("file_name", posexplode(valid_fields).alias("index", "value"))
        .withColumn("value", rules.value(value))
        .groupBy("file_name", "index")
        .agg(
            F.max(type_rank).alias("breadth"),
            F.count(value).alias("value_count"),
            count_if(value.isNull()).alias("null_count"),
        )
    )
    return (
        headers.select("file_name", posexplode("header").alias("index", "column_name"))
        .join(column_stats, ["file_name", "index"], "left")
        .select(
            "file_name",
            (col("index") + 1).alias("position"),
            "column_name",
            get(lit(_TYPES), zero_if_null("breadth")).alias("inferred_type"),
            zero_if_null("value_count").alias("value_count"),
            zero_if_null("null_count").alias("null_count"),
        )
    )
