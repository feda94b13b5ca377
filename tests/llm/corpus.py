"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ba be bi bo da de di do ka ke ki ko la le li lo ma me mi mo na ne ni no ra re ri ro sa se si so".split()

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = [
    "_salt",
    "_salts",
    "_document",
    "_dropped",
    "_word",
    "_bits",
    "digest",
    "row",
    "first",
    "ids",
    "a.b",
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic text that is deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


# Nulls, empty and very long texts, duplicate rows and IDs, and unusual characters.
EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, "Ünï 漢字 😀 e\u0301\u00a0x \u2003 İ\r\nit's  two\n\n spaces \x00 "),
    (5, generate_text(5, 30_000)),
    (6, generate_text(6, 40)),
    (6, generate_text(6, 40)),
    (6, generate_text(7, 40)),
    (None, generate_text(8, 40)),
    (None, None),
    (-9, "x" * 5000),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with three partitions from the given rows."""
    arrow_schema = spark.createDataFrame([], schema).toArrow().schema
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema), schema
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column for each name in `CONFLICTING_COLUMN_NAMES`, using the name as its value."""
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    """Assert that the columns added by `with_conflicting_columns` are unchanged."""
    result = df.toArrow()
    assert all(
        set(result[name].to_pylist()) == {name} for name in CONFLICTING_COLUMN_NAMES
    )
