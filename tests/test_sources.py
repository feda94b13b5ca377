"""Tests for CSV reading and writing, line numbering and table storage."""

import datetime
import itertools
from decimal import Decimal
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from crossfoot.errors import MissingTableError, OccupiedFolderError, SchemaError
from crossfoot.schemas import ACCOUNTS_SCHEMA
from crossfoot.sources.csv_files import infer_csv, read_csv, write_csv
from crossfoot.sources.deliveries import read_lines
from crossfoot.sources.store import Store
from tests import small_ledger, support
from tests.support import assert_same_rows, make_dataframe

EDGE_CASE_TEXT_STRATEGY = st.text(
    "a ,\"\\\0\t\r\n#'\u00e9\ufeff\U0001f375"
) | st.sampled_from([None, "", "NA", "null", '""'])


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(EDGE_CASE_TEXT_STRATEGY, EDGE_CASE_TEXT_STRATEGY), min_size=60)
)
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path_factory, rows):
    written_df = write_csv(
        spark.createDataFrame(rows, "a string, b string"),
        str(tmp_path_factory.mktemp("csv")),
    )
    assert_same_rows(written_df, rows)


def test_csv_round_trip_preserves_special_character_combinations(spark, tmp_path):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in itertools.product('a ",\\\0\r\n\uffff', repeat=length)
    ]
    rows = [(text, text) for text in texts]
    assert_same_rows(
        write_csv(spark.createDataFrame(rows, "a string, b string"), str(tmp_path)),
        rows,
    )


def test_overwrite_with_empty_dataframe_leaves_header_only(spark, tmp_path):
    accounts = make_dataframe(spark, "accounts", small_ledger.ACCOUNTS)
    write_csv(accounts, str(tmp_path / "out"))
    write_csv(accounts.limit(0), str(tmp_path / "out"))
    assert [part_file.read_text() for part_file in tmp_path.glob("out/part-*")] == [
        "account_number,account_name\n"
    ]


def test_write_csv_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(OccupiedFolderError, match="notes.txt"):
            write_csv(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_csv_columns_are_resolved_by_name_or_inferred(spark, tmp_path):
    path = tmp_path / "in.csv"
    path.write_bytes(b"note,amount,day,id\r\nx,1.50,2024-03-05,7")
    typed_df = read_csv(
        spark,
        str(path),
        StructType.fromDDL("id bigint, day date, amount decimal(18,2)"),
    )
    assert_same_rows(typed_df, [(7, datetime.date(2024, 3, 5), Decimal("1.50"))])
    assert [dtype for _, dtype in infer_csv(spark, str(path)).dtypes] == [
        "string",
        "double",
        "date",
        "bigint",
    ]
    with pytest.raises(SchemaError, match="account_number, account_name"):
        read_csv(spark, str(path), ACCOUNTS_SCHEMA)


def test_null_markers_and_quoted_empty_strings_preserve_numeric_types(spark, tmp_path):
    path = tmp_path / "in.csv"
    path.write_text(
        '"id","amount","note","flag"\n"1","","","true"\n"NA","2.5","NA","N/A"\n3,4,x,\n'
    )
    expected = [(1, None, "", True), (None, 2.5, "NA", None), (3, 4.0, "x", None)]
    schema = StructType.fromDDL("id bigint, amount double, note string, flag boolean")
    assert_same_rows(read_csv(spark, str(path), schema), expected)
    assert infer_csv(spark, str(path)).schema == schema
    assert_same_rows(infer_csv(spark, str(path)), expected)
    with pytest.raises(PySparkException, match="malformed flag: true"):
        read_csv(spark, str(path), StructType.fromDDL("flag date")).collect()


def test_fallback_types_apply_only_to_all_null_columns(spark, tmp_path):
    path = tmp_path / "in.csv"
    path.write_text("id,day,other\n1,NA,\n")
    inferred_df = infer_csv(
        spark, str(path), when_blank={"id": "string", "day": "date"}
    )
    assert inferred_df.dtypes == [
        ("id", "bigint"),
        ("day", "date"),
        ("other", "bigint"),
    ]
    assert_same_rows(inferred_df, [(1, None, None)])


@pytest.mark.parametrize(
    "last_note, is_shared", [('"a, ""b"""', True), ('"a\nb"', False)]
)
def test_large_csv_is_split_across_tasks_unless_multiline(
    spark, tmp_path, last_note, is_shared
):
    path = tmp_path / "in.csv"
    path.write_text(
        "id,note\n"
        + "".join(f"{row_id},x\n" for row_id in range(999))
        + f"999,{last_note}\n"
    )
    with support.settings(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        partition_sizes = support.rows_per_task(infer_csv(spark, str(path)))
    assert (sum(partition_sizes), len(partition_sizes) > 5) == (1000, is_shared)


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    long_file_lines = [
        f"line {line_no}" if line_no % 9 else "" for line_no in range(1, 500)
    ]
    lines_by_file = {
        "long one+%20.csv": long_file_lines,
        "short.csv": ["a lone\rreturn"],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_bytes("\r\n".join(lines).encode())
    with support.settings(spark, {"spark.sql.files.maxPartitionBytes": 500}):
        numbered_df = read_lines(spark, str(tmp_path))
    assert len(support.rows_per_task(numbered_df)) > 5
    expected = [
        (name, line_no, text)
        for name, lines in lines_by_file.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    assert_same_rows(numbered_df, expected)


def test_duplicate_file_names_are_distinguished_by_path(spark, tmp_path):
    files = [tmp_path / subdir / "journal.csv" for subdir in ("north", "south")]
    for file in files:
        file.parent.mkdir()
        file.write_text(file.parent.name)
    assert_same_rows(read_lines(spark, str(files[0])), [("journal.csv", 1, "north")])
    assert_same_rows(
        read_lines(spark, f"{tmp_path}/*/*.csv"),
        [(str(file), 1, file.parent.name) for file in files],
    )


def test_table_supports_self_overwrite_append_and_drop(spark, store):
    table = store.table("numbers")
    table.drop()
    table.replace(spark.range(2))
    table.replace(table.read().withColumn("id", col("id") + 10))
    table.append(table.read())
    assert_same_rows(
        Store(spark.newSession(), store.path).table("numbers").read(),
        [(10,), (11,)] * 2,
    )
    table.drop()
    with pytest.raises(MissingTableError):
        table.read()
    table.append(spark.range(1))
    assert_same_rows(table.read(), [(0,)])


def test_append_resolves_columns_by_name_and_enforces_schema(spark, store):
    table = store.table("pairs")
    table.append(spark.sql("SELECT 1 AS a, 2 AS b"))
    table.append(spark.sql("SELECT 4 AS b, 3 AS a"))
    for mismatched_columns in (
        "1 AS a",
        "1 AS a, 2 AS b, 3 AS c",
        "1 AS a, 'two' AS b",
    ):
        with pytest.raises(SchemaError):
            table.append(spark.sql(f"SELECT {mismatched_columns}"))
    assert_same_rows(table.read(), [(1, 2), (3, 4)])


@pytest.mark.parametrize("write", ["replace", "append"])
def test_failed_write_leaves_table_unchanged(spark, store, write):
    table = store.table("numbers")
    table.replace(spark.range(1))
    failing_df = spark.range(0, 8, numPartitions=8).selectExpr(
        "if(id < 7, id, raise_error('lost')) AS id"
    )
    with pytest.raises(PySparkException, match="lost"):
        getattr(table, write)(failing_df, tag="delivery")
    assert not table.has_write("delivery")
    assert_same_rows(table.read(), [(0,)])


def test_data_files_without_success_marker_are_ignored(spark, store):
    table = store.table("numbers")
    table.replace(spark.range(1))
    Path(table.path, table.parts()[0], "_SUCCESS").unlink()
    assert not table.exists()


def test_sql_binds_parameters_as_values(spark, store):
    store.accounts.replace(make_dataframe(spark, "accounts", small_ledger.ACCOUNTS))
    store.journal.replace(
        make_dataframe(spark, "journal_entries", small_ledger.JOURNAL)
    )
    statement = """
        WITH chosen AS (SELECT * FROM accounts WHERE account_name = :name)
        SELECT count(*) FROM journal_entries JOIN chosen USING (account_number)
    """
    assert store.sql(statement, name="Fees").first()[0] == 4
    # Simulate a SQL injection attempt.
    assert store.sql(statement, name="Fees' OR '1' = '1").first()[0] == 0
