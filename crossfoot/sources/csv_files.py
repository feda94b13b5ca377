"""Read and write UTF-8 CSV files with a header row, in a format that round-trips losslessly.

Quoting follows RFC 4180. Null is written as an empty field and an empty string as `""`. Whitespace
and line breaks within values are preserved.
"""

import uuid

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when
from pyspark.sql.types import StringType, StructField, StructType

from crossfoot.functions.csv_fields import NULL_VALUES, has_unpaired_quote
from crossfoot.schemas import quoted_col, require_columns
from crossfoot.sources.column_types import with_inferred_types
from crossfoot.sources.folders import RECORDS_PER_FILE, get_overwrite_writer

MALFORMED_COLUMN = "_malformed"

# The reader always maps one string to null, by default the empty string. Use one that never occurs in the data.
_NULL_SENTINEL = uuid.uuid4().hex

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # Defaults to NUL, which would strip NUL characters from values.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_WRITE_OPTIONS = {
    **_DIALECT,
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "maxRecordsPerFile": RECORDS_PER_FILE,
}


def _csv_reader(spark: SparkSession, multiline: bool) -> DataFrameReader:
    return spark.read.options(
        **_DIALECT,
        multiLine=multiline,
        nullValue=_NULL_SENTINEL,
        enforceSchema=False,
        mode="FAILFAST",
    )


def _resolve_multiline(spark: SparkSession, path: str, multiline: bool | None) -> bool:
    if multiline is None:
        return (
            not spark.read.text(path).filter(has_unpaired_quote(col("value"))).isEmpty()
        )
    return multiline


def write_csv(
    rows: DataFrame, path: str, null_word: str = "", compression: str = "none"
) -> DataFrame:
    """Write `rows` as CSV, overwriting the directory `path`, and return a DataFrame that reads them back.

    `null_word` sets a null marker for systems that need one. Any string equal to it is read back as null.
    """
    get_overwrite_writer(rows, path).save(
        format="csv", nullValue=null_word, compression=compression, **_WRITE_OPTIONS
    )
    return read_csv_output(rows.sparkSession, path, rows.schema, null_word)


def read_csv_output(
    spark: SparkSession, path: str, schema: StructType, null_word: str = ""
) -> DataFrame:
    """Read files written by `write_csv` with this schema. A malformed record or value raises an error when read."""
    # Code-generated casts are faster than the CSV reader's own date and decimal parsers.
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    raw_df = _csv_reader(spark, multiline=True).csv(
        path, string_schema, nullValue=null_word or _NULL_SENTINEL
    )
    return raw_df.select(
        *(
            _strict_cast(quoted_col(field.name), field).alias(field.name)
            for field in schema
        )
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType, multiline: bool | None = None
) -> DataFrame:
    """Read the columns in `schema` by name, regardless of header order, and ignore any others.

    String columns are preserved exactly. In other columns, `""` and markers such as NA become null. A missing
    column raises an error immediately. A malformed record or value raises an error when read, unless the
    schema includes the string column `MALFORMED_COLUMN`, which captures it instead.

    Files are split across tasks unless records can span multiple lines. `multiline` specifies whether
    they can; by default this is detected with a quick scan of the files.
    """
    multiline = _resolve_multiline(spark, path, multiline)
    required_columns = [name for name in schema.names if name != MALFORMED_COLUMN]
    file_schema = require_columns(
        _csv_reader(spark, multiline).csv(path),
        required_columns,
        f"the header of {path}",
    ).schema
    reader = _csv_reader(spark, multiline)
    is_permissive = MALFORMED_COLUMN in schema.names
    if is_permissive:
        file_schema.add(schema[MALFORMED_COLUMN])
        reader = reader.options(
            mode="PERMISSIVE", columnNameOfCorruptRecord=MALFORMED_COLUMN
        )

    columns = {name: quoted_col(name) for name in schema.names}
    malformed_values = []
    for field in schema:
        if field.dataType != StringType():
            raw_value = when(
                ~quoted_col(field.name).isin(*NULL_VALUES), quoted_col(field.name)
            )
            value = raw_value.try_cast(field.dataType)
            malformed_values.append(when(value.isNull(), raw_value))
            columns[field.name] = (
                value if is_permissive else _strict_cast(raw_value, field)
            )
    if is_permissive:
        columns[MALFORMED_COLUMN] = coalesce(MALFORMED_COLUMN, *malformed_values)
    return reader.csv(path, file_schema).select(
        *(value.alias(name) for name, value in columns.items())
    )


def _strict_cast(raw_value: Column, field: StructField) -> Column:
    """Cast a string column to the field's type, raising on invalid non-null values regardless of ANSI mode."""
    if field.dataType == StringType():
        return raw_value
    cast_error = raise_error(concat(lit(f"malformed {field.name}: "), raw_value))
    return coalesce(
        raw_value.try_cast(field.dataType), when(raw_value.isNotNull(), cast_error)
    )


def infer_csv(
    spark: SparkSession,
    path: str,
    multiline: bool | None = None,
    when_blank: dict[str, str] | None = None,
) -> DataFrame:
    """Read CSV files and infer their schema using `with_inferred_types`, which costs an extra scan.

    See `read_csv` for `multiline`. `when_blank` gives fallback types for columns with no values to infer
    from, so that a header-only file does not change the schema.
    """
    raw_df = _csv_reader(spark, _resolve_multiline(spark, path, multiline)).csv(path)
    return with_inferred_types(raw_df, raw_df.columns, when_blank=when_blank)
