"""Helpers for building test data and comparing results."""

import datetime
import io
import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id, udf
from pyspark.sql.types import DecimalType, StructField, TimestampType
from pyspark.sql.pandas.types import to_arrow_schema

from crossfoot.schemas import EXPORT_SCHEMAS

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"

# Disable automatic broadcast joins and AQE partition coalescing so that small test tables
# exercise the same execution paths as large ones.
LARGE_DATA_CONF = {
    BROADCAST_THRESHOLD_KEY: -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


def get_sample_export_dir(scale: str) -> str:
    """Return the sample export directory for a scale such as "sf0.001". Skip the test if TEST_DATA_DIR is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR names no folder of sample exports")
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def instant(text: str) -> datetime.datetime:
    """Parse a timezone-naive ISO timestamp as UTC."""
    return datetime.datetime.fromisoformat(text).replace(tzinfo=datetime.UTC)


def make_arrow_table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an export table in Arrow. Decimals and timestamps may be strings; omitted trailing values are null."""
    schema = EXPORT_SCHEMAS[table_name]
    parsers = {DecimalType: Decimal, TimestampType: instant}

    def coerce_value(value: object, field: StructField) -> object:
        parser = parsers.get(type(field.dataType))
        return parser(value) if parser and isinstance(value, str | int) else value

    records = [
        {
            field.name: coerce_value(value, field)
            for field, value in zip(schema, row, strict=False)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Iterable[tuple]
) -> DataFrame:
    """Build an export table as a DataFrame, converting rows with `make_arrow_table`."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), EXPORT_SCHEMAS[table_name]
    )


def write_export(output_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write a Parquet export and return its directory. Tables not provided are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for table_name in EXPORT_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement against the export tables in DuckDB and return the result."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in EXPORT_SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(statement))


def collect_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect rows as tuples, sorted deterministically by value with nulls first."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns), strict=True)

    def sort_key(row: tuple) -> list:
        # Compare floats last because rounding can differ between two correct results.
        return [
            (value is not None, value)
            for value in sorted(row, key=lambda value: isinstance(value, float))
        ]

    return sorted(result, key=sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates. Floats use a relative tolerance of 1e-9."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        rows_match = actual_row == expected_row or all(
            (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
                if isinstance(a, float) and b is not None
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def _format_arrow_type(data_type: pa.DataType) -> str:
    # Ignore decimal precision because DuckDB widens sums to 38 digits, including integer sums.
    if pa.types.is_decimal(data_type):
        return f"decimal with scale {data_type.scale}" if data_type.scale else "int64"
    return (
        f"list of {_format_arrow_type(data_type.value_type)}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def assert_matches_sql(actual: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that the DataFrame's column names, types and rows match the SQL result."""
    actual, expected = actual.toArrow(), run_sql(data_dir, statement)
    actual_schema, expected_schema = (
        [(field.name, _format_arrow_type(field.type)) for field in table.schema]
        for table in (actual, expected)
    )
    assert (
        actual_schema == expected_schema
    ), f"found {actual_schema}, expected {expected_schema}"
    assert_same_rows(actual, expected)


def get_physical_plan(rows: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        rows.explain()
    return buffer.getvalue()


def rows_per_task(rows: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition."""
    return [count for _, count in rows.groupBy(spark_partition_id()).count().collect()]


def count_shuffled_rows(rows: DataFrame) -> int:
    """Execute the DataFrame and return the total number of shuffle records written."""

    def count_shuffle_records(node) -> int:
        node_type = node.getClass().getSimpleName()
        children = node.children()
        if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
            return count_shuffle_records(
                node.executedPlan()
                if node_type == "AdaptiveSparkPlanExec"
                else node.plan()
            )
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node_type == "ShuffleExchangeExec"
            else 0
        )
        return records_written + sum(
            count_shuffle_records(children.apply(index))
            for index in range(children.size())
        )

    rows.collect()
    return count_shuffle_records(rows._jdf.queryExecution().executedPlan())


def with_row_counter(rows: DataFrame, counter: Accumulator) -> DataFrame:
    """Return the same rows, incrementing the accumulator each time a row is evaluated."""

    def increment_counter() -> bool:
        counter.add(1)
        return True

    return rows.where(udf(increment_counter, "boolean").asNondeterministic()())


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key)
            if value is not None:
                spark.conf.set(key, value)
