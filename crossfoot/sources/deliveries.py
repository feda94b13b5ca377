"""Parse journal deliveries: CSV files that vary in schema and may be malformed.

All parsing operates on numbered lines (file_name, line_no, line_text), so one large file is
parallelized across tasks just like many small ones. The first line of each file is its header.
"""

import re
from collections.abc import Container, Iterable
from dataclasses import dataclass
from itertools import count
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_remove,
    coalesce,
    get,
    isnotnull,
    isnull,
    least,
    left,
    length,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    replace,
    size,
    substr,
    substring_index,
    transform,
    url_decode,
    when,
)
from pyspark.sql.types import DataType, DecimalType
from pyspark.sql.streaming import DataStreamReader

from crossfoot.errors import LoadError
from crossfoot.functions.csv_fields import (
    NULL_VALUES,
    parse_amount,
    parse_key,
    split_record,
)
from crossfoot.functions.evaluation import evaluate_once
from crossfoot.operators.joins import checkpoint_with_size, lookup
from crossfoot.operators.lineage import checkpoint, observing
from crossfoot.schemas import AMOUNT_TYPE, JOURNAL_COLUMNS, KEY_TYPE
from crossfoot.sources.column_types import with_inferred_types
from crossfoot.sources.folders import File, Folder
from crossfoot.sources.multiline import join_continued_lines
from crossfoot.sources.store import ORIGIN_COLUMNS

# Metadata files written alongside data files: success markers and checksums.
_METADATA_FILE_PATTERN = re.compile(r".*/(_SUCCESS|\.[^/]*\.crc)", re.DOTALL)
# Wider tables are impractical, so a delivery that exceeds this limit fails to load.
_MAX_EXTRA_COLUMNS = 10_000


@dataclass(frozen=True)
class CsvRules:
    """Options for parsing CSV fields into typed values.

    Attributes:
        multiline: allow line breaks in quoted fields. When disabled, an unclosed quote affects only one line.
        extra_columns: how to handle columns other than the four journal columns: "drop" them, keep them
            as "text", or "infer" each column's type from all of its values.
        text_columns: extra columns to exclude from type inference and keep as strings.
    """

    key_type: DataType = KEY_TYPE
    amount_type: DecimalType = AMOUNT_TYPE
    null_words: tuple[str, ...] = NULL_VALUES
    multiline: bool = False
    extra_columns: Literal["drop", "text", "infer"] = "drop"
    text_columns: tuple[str, ...] = ()

    def value(self, text: Column) -> Column:
        """Return the field's text, or null if it matches one of `null_words`."""
        return when(~text.isin(*self.null_words), text)


DEFAULT_RULES = CsvRules()


def scan_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read lines recursively from `path`, along with each line's file URI and input split offset."""
    return reader.text(path, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS uri",
        "_metadata.file_block_start AS split_start",
        "value AS line_text",
    )


def number_lines(raw_lines: DataFrame, path: str, multiline: bool = False) -> DataFrame:
    """Add 1-based, per-file line numbers to the `scan_lines` output for `path` without shuffling the lines.

    Lines end with LF or CRLF. A lone CR is treated as data, since a partial record could look like a valid one.
    If `multiline` is set, line breaks inside quotes are also treated as data.
    """
    # Each split is read sequentially by a single task, so its lines get consecutive ids.
    lines = checkpoint(raw_lines.withColumn("id", monotonically_increasing_id()))
    running_line_count = F.sum("lines").over(
        Window.partitionBy("uri").orderBy("split_start")
    )
    splits, splits_bytes = checkpoint_with_size(
        lines.groupBy("uri", "split_start")
        .agg(F.count("*").alias("lines"), F.max("id").alias("last_id"))
        .withColumn("shift", running_line_count - F.col("last_id"))
        .withColumn(
            "file_name",
            _relative_file_path(Folder(raw_lines.sparkSession, path).absolute_path),
        )
    )
    numbered = lookup(
        lines, splits, ["uri", "split_start"], "inner", table_bytes=splits_bytes
    ).selectExpr("file_name", "id + shift AS line_no", "line_text")
    text = F.col("line_text")
    stripped_text = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(
        text
    )
    return (join_continued_lines(numbered) if multiline else numbered).withColumn(
        "line_text", stripped_text
    )


def _relative_file_path(root: str) -> Column:
    """Return the file path relative to `root`, so same-named files in different directories do not collide."""
    encoded_path = regexp_replace("uri", r"^[^/]*(//[^/]*)?", "")
    path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
    return (
        when(path == root, substring_index(path, "/", -1))
        .when(path.startswith(f"{root}/"), substr(path, lit(len(root) + 2)))
        .otherwise(path)
    )


def read_lines(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read numbered lines from a file, a directory tree or a glob pattern."""
    return number_lines(scan_lines(spark.read, path), path, multiline)


def list_delivered_files(
    spark: SparkSession, path: str, known: Container[str] = ()
) -> dict[str, File]:
    """Return the data files at `path`, readable or not, keyed by `file_name`. Skip locations in `known`."""
    folder = Folder(spark, path)
    root = folder.absolute_path
    return {
        (
            root.rpartition("/")[2]
            if file.absolute_path == root
            else file.absolute_path.removeprefix(f"{root}/")
        ): file
        for file in folder.files(known)
        if not _METADATA_FILE_PATTERN.fullmatch(file.absolute_path)
    }


def build_file_rejections(
    spark: SparkSession, unread: Iterable[tuple[str, File]]
) -> DataFrame:
    """Build rows with the `ParsedDelivery.refused` schema for `list_delivered_files` entries that yielded no lines."""
    rows = [
        {"file_name": name, "reason": "hidden_name" if file.is_hidden else "empty"}
        for name, file in unread
    ]
    schema = pa.schema(
        {
            "file_name": pa.string(),
            "header": pa.list_(pa.string()),
            "reason": pa.string(),
        }
    )
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def count_in_header(column_name: str) -> Column:
    """Count the occurrences of `column_name` in the `header` array."""
    return size("header") - size(array_remove("header", column_name))


def parse_file_headers(lines: DataFrame) -> DataFrame:
    """Return one row per file with `header_line`, `header` (the column names), `header_ok` and `skips_numbers`.

    A malformed or empty header yields an empty array. A valid header contains each journal column exactly once.
    """
    text = regexp_replace("header", "^\ufeff", "")
    column_names = coalesce(when(text != "", split_record(text)), array())
    return checkpoint(
        lines.groupBy("file_name")
        .agg(
            F.min("line_no").alias("header_line"),
            min_by("line_text", "line_no").alias("header"),
            (F.max("line_no") - F.min("line_no") >= F.count("*")).alias(
                "skips_numbers"
            ),
        )
        .withColumn("header", column_names)
        .withColumn(
            "header_ok",
            least(*(count_in_header(column) == 1 for column in JOURNAL_COLUMNS)),
        )
    )


def split_records(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Join each non-empty data line to its file's row in `headers` and split it into `fields`."""
    return (
        lookup(lines.filter(F.col("line_text") != ""), headers, "file_name", "inner")
        .filter(F.col("line_no") > F.col("header_line"))
        .withColumn("fields", split_record(F.col("line_text")))
    )


def parse_journal(
    lines: DataFrame, headers: DataFrame, rules: CsvRules = DEFAULT_RULES
) -> DataFrame:
    """Parse each record into its source location, raw text, four journal columns, `extras` and rejection `reason`.

    Columns are resolved by name within each file. `reason` is null for valid records. A malformed number
    rejects the record, since a null would be indistinguishable from a missing value. If `headers` has an
    `extras_at` column, `extras` contains the values at those indices.
    """
    file_layouts = headers.select(
        "file_name",
        "header_line",
        "header_ok",
        (
            "extras_at"
            if "extras_at" in headers.columns
            else lit(None).cast("array<int>").alias("extras_at")
        ),
        size("header").alias("width"),
        *(
            (array_position("header", name) - 1).cast("int").alias(f"{name}_at")
            for name in JOURNAL_COLUMNS
        ),
    )
    raw_columns = {
        f"{name}_text": rules.value(get("fields", f"{name}_at"))
        for name in JOURNAL_COLUMNS
    }
    parsed_columns = {
        "transaction_id": parse_key(F.col("transaction_id_text"), rules.key_type),
        "transaction_date": F.col("transaction_date_text"),
        "account_number": parse_key(F.col("account_number_text"), rules.key_type),
        "amount": parse_amount(F.col("amount_text"), rules.amount_type),
    }
    reason = (
        when(~F.col("header_ok"), "bad_header")
        .when(isnull("fields"), "bad_quoting")
        .when(size("fields") != F.col("width"), "field_count")
    )
    for name in ("transaction_id", "account_number", "amount"):
        reason = reason.when(isnotnull(f"{name}_text") & isnull(name), f"bad_{name}")
    extras = transform(
        "extras_at", lambda index: rules.value(get("fields", index))
    ).alias("extras")
    return (
        split_records(lines, file_layouts)
        .withColumns(raw_columns)
        .withColumns(parsed_columns)
        .select(
            "file_name",
            "line_no",
            "line_text",
            *JOURNAL_COLUMNS,
            extras,
            evaluate_once(reason).alias("reason"),
        )
    )


@dataclass(frozen=True)
class ParsedDelivery:
    """Result of parsing a delivery: the file `headers`, `accepted` journal lines and `rejected` records."""

    headers: DataFrame
    accepted: DataFrame
    rejected: DataFrame

    @property
    def refused(self) -> DataFrame:
        """Files rejected entirely because of an invalid header, with columns file_name, header and reason."""
        return self.headers.filter(~F.col("header_ok")).selectExpr(
            "file_name", "header", "'bad_header' AS reason"
        )


def parse_files(
    lines: DataFrame,
    rules: CsvRules = DEFAULT_RULES,
    *,
    numbered_from_one: bool = False,
    store_records: bool = False,
) -> ParsedDelivery:
    """Parse numbered lines. Accepted rows retain file_name, line_no and any extra columns that `rules` keeps.

    Extra columns are merged by name and are null for files that lack them. A case-insensitive name
    collision, including one within the same header, is resolved with a suffix: `memo`, `memo_2`.

    If `store_records` is set, the lines are parsed eagerly into a `checkpoint`. Otherwise, type inference
    and every action on the accepted or rejected records parse all lines again.
    """
    headers = parse_file_headers(
        lines.filter(F.col("line_no") == 1) if numbered_from_one else lines
    )
    extras = {} if rules.extra_columns == "drop" else _extra_columns(headers)
    file_layouts = (
        headers.withColumn("extras_at", array(*extras.values())) if extras else headers
    )
    records = parse_journal(lines, file_layouts, rules)
    may_have_rejects = True
    if store_records:
        records, may_have_rejects = _checkpoint_records(records)
    extra_values = (
        get("extras", index).alias(name) for index, name in enumerate(extras)
    )
    valid = accepted(records, "file_name", "line_no", *extra_values)
    if rules.extra_columns == "infer":
        valid = with_inferred_types(
            valid,
            [col for col in extras if col not in rules.text_columns],
            rules.null_words,
        )
    return ParsedDelivery(
        headers, valid, rejected(records if may_have_rejects else records.limit(0))
    )


def _checkpoint_records(records: DataFrame) -> tuple[DataFrame, bool]:
    """Checkpoint `parse_journal` output, keeping raw text only for rejects, and return it with a has-rejects flag."""
    pruned = records.withColumn(
        "line_text", when(isnotnull("reason"), F.col("line_text"))
    )
    checkpointed, metrics = observing(
        checkpoint, pruned, F.count("reason").alias("rejects")
    )
    return checkpointed, metrics["rejects"] > 0


def _extra_columns(headers: DataFrame) -> dict[str, Column]:
    """Map the output name of each extra column in the valid headers to its index in the `header` array."""
    name = F.col("name")
    occurrence = size(
        F.filter(F.slice("header", 1, F.col("at")), lambda field: field == name)
    )
    extra_fields = (
        headers.filter("header_ok")
        .select("header", posexplode("header").alias("at", "name"))
        .filter(~name.isin(*JOURNAL_COLUMNS))
        .select(
            occurrence.alias("repeat"),
            (name != lower(name)).alias("has_capitals"),
            name,
        )
        .distinct()
        .take(_MAX_EXTRA_COLUMNS + 1)
    )
    if len(extra_fields) > _MAX_EXTRA_COLUMNS:
        raise LoadError(
            f"the headers name more than {_MAX_EXTRA_COLUMNS} different columns"
        )
    column_indices = {}
    used_names = {*JOURNAL_COLUMNS, *ORIGIN_COLUMNS}
    for row in sorted(extra_fields):
        candidates = (
            f"{row.name or 'unnamed'}{f'_{suffix}' * (suffix > 1)}"
            for suffix in count(1)
        )
        output_name = next(
            candidate
            for candidate in candidates
            if candidate.casefold() not in used_names
        )
        used_names.add(output_name.casefold())
        column_indices[output_name] = get(_header_positions(row.name), row.repeat)
    return column_indices


def _header_positions(name: str) -> Column:
    return array_compact(
        transform("header", lambda field, index: when(field == name, index))
    )


def accepted(records: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select the journal columns, followed by `extra_columns`, from the valid `parse_journal` records."""
    return records.filter(isnull("reason")).select(*JOURNAL_COLUMNS, *extra_columns)


def rejected(records: DataFrame) -> DataFrame:
    """Return the invalid `parse_journal` records with their source location, raw text and rejection reason."""
    return records.filter(isnotnull("reason")).select(
        "file_name", "line_no", "line_text", "reason"
    )


def get_accepted_lines(lines: DataFrame, rules: CsvRules = DEFAULT_RULES) -> DataFrame:
    """Parse a delivery and return the journal lines that a load would accept."""
    return accepted(parse_journal(lines, parse_file_headers(lines), rules))
