"""Read and write the migration's text report.

The report lists every migrated line, so it is rendered and written by the executors. Each section has
its own numbered subfolder, which orders the report without a sort: `zcat -f report/*/part-*` prints it.
Fixed-width lines are mostly padding, so reports for large journals are compressed with gzip.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    format_string,
    inline,
    lit,
    regexp_count,
    struct,
)

from crossfoot.defaults import THRESHOLD_PCT
from crossfoot.migration.balances import VALIDATION_COLUMNS
from crossfoot.migration.quality import Gate, line_count_aggs, with_clean_flag
from crossfoot.migration.transform import CLEAN_COLUMNS
from crossfoot.operators.concurrency import run_concurrently
from crossfoot.operators.lineage import observing
from crossfoot.operators.text_table import TextTable, column_width_aggs, render_table
from crossfoot.schemas import TRANSFORMED_SCHEMA, VALIDATION_SCHEMA
from crossfoot.sources.csv_files import read_csv
from crossfoot.sources.folders import (
    NO_SUCCESS_MARKER_OPTIONS,
    RECORDS_PER_FILE,
    SUCCESS_MARKER,
    Folder,
    get_overwrite_writer,
    choose_text_compression,
)

REPORT_SCHEMA = "section int, line string"

# Fixed report titles and metric templates.
_TITLE = "=== Data Migration Valid Transactions Report ==="
_METRIC_TEMPLATES = {
    "total_records": "Total records processed: %d",
    "valid_records": "Valid records after filtering: %d",
    "invalid_pct": "Invalid percentage: %.2f%%",
}
_CLEAN_TITLE = "=== Transformed Transactions ==="
_VALIDATION_TITLE = "=== Validation Transactions ==="


def format_metric_lines(get_metric: Callable[[str], Column] = col) -> list[Column]:
    """Format the gate metrics as report lines. `get_metric` maps a metric name to its column."""
    return [
        format_string(template, get_metric(name))
        for name, template in _METRIC_TEMPLATES.items()
    ]


def write_sections(
    spark: SparkSession,
    sections: Sequence[str | Column | DataFrame],
    path: str,
    compression: str = "none",
) -> int:
    """Overwrite `path` with UTF-8 text sections, each either literal text or a DataFrame with a `line` column.

    Return the number of non-blank lines. Each DataFrame row counts as one line.
    """
    numbered_sections = [
        (f"{number:02d}", section) for number, section in enumerate(sections, start=1)
    ]
    text_sections = [
        struct(lit(number).alias("section"), lit(section).alias("line"))
        for number, section in numbered_sections
        if not isinstance(section, DataFrame)
    ]
    lines = spark.range(0, 1, numPartitions=1).select(inline(array(*text_sections)))
    options = {
        "format": "text",
        "compression": compression,
        "maxRecordsPerFile": RECORDS_PER_FILE,
        **NO_SUCCESS_MARKER_OPTIONS,
    }
    non_blank_count = F.sum(regexp_count("line", lit(r"[^\r\n]+"))).alias("lines")
    _, metrics = observing(
        lambda df: get_overwrite_writer(df, path).save(
            partitionBy="section", **options
        ),
        lines,
        non_blank_count,
    )
    # Write tables directly to their subfolders, because a partitioned write would sort all rows in each task.
    write_jobs = [
        partial(_write_table, section, f"{path}/section={number}", **options)
        for number, section in numbered_sections
        if isinstance(section, DataFrame)
    ]
    table_line_counts = run_concurrently(spark, *write_jobs) if write_jobs else []
    Folder(spark, path).write_note(SUCCESS_MARKER, "")
    return metrics["lines"] + sum(table_line_counts)


def _write_table(table: DataFrame, path: str, **options: Any) -> int:
    """Write a rendered table and return the number of non-blank lines."""
    non_blank_count = count_if(col("line") != "").alias("lines")
    return observing(lambda df: df.write.save(path, **options), table, non_blank_count)[
        1
    ]["lines"]


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read the non-blank lines of a report with their section numbers."""
    lines = spark.read.schema("line string, section int").text(path)
    return lines.filter(col("line") != "").select("section", "line")


def write_report_from_csv(
    spark: SparkSession,
    transformed_path: str,
    validation_path: str,
    report_dir: str,
    threshold_pct: float = THRESHOLD_PCT,
    *,
    raise_at_gate: bool = True,
) -> Gate:
    """Evaluate the quality gate and write the report from a previous run's CSV outputs.

    The CSV files are not modified, and the journal is not needed. The transactions at
    `validation_path` are excluded from the migrated lines and shown in the validation section.
    A failed gate raises `QualityGateError` unless `raise_at_gate` is false.
    """
    transformed = read_csv(spark, transformed_path, TRANSFORMED_SCHEMA)
    validation = read_csv(spark, validation_path, VALIDATION_SCHEMA)
    gate = gate_and_report(
        transformed, validation, validation, report_dir, threshold_pct
    )
    if raise_at_gate:
        gate.enforce()
    return gate


def gate_and_report(
    transformed: DataFrame,
    excluded: DataFrame,
    validation: DataFrame,
    path: str,
    threshold_pct: float = THRESHOLD_PCT,
) -> Gate:
    """Compute gate metrics and column widths in one pass, then write the report in a second if `Gate.has_report`."""
    flagged = with_clean_flag(transformed, excluded)
    is_clean = col("is_clean")
    metrics = (
        flagged.agg(*line_count_aggs(), *column_width_aggs(CLEAN_COLUMNS, is_clean))
        .first()
        .asDict()
    )
    gate = Gate.of(metrics, threshold_pct)
    if gate.has_report:
        write_report(
            gate,
            render_table(flagged.filter(is_clean).select(*CLEAN_COLUMNS), metrics),
            validation,
            path,
        )
    return gate


def write_report(
    gate: Gate, migrated_table: TextTable, validation: DataFrame, path: str
) -> int:
    """Write the title, gate metrics, clean lines and validation list, and return the number of non-blank lines."""
    validation_table = render_table(
        validation.select(*VALIDATION_COLUMNS).orderBy("transaction_id")
    )
    sections = [
        f"{_TITLE}\n",
        *format_metric_lines(lambda name: lit(getattr(gate, name))),
        f"\n{_CLEAN_TITLE}",
        migrated_table.heading,
        migrated_table.body,
        f"\n{_VALIDATION_TITLE}",
        validation_table.heading,
        validation_table.body,
    ]
    spark = validation.sparkSession
    return write_sections(
        spark, sections, path, choose_text_compression(spark, gate.total_records)
    )
