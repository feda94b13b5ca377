"""Pipeline that turns raw documents into packed training sequences using the `crossfoot.llm` operators.

Every stage takes the session, the previous stage's output, and the directory of the corpus tables.
All stages except the last preserve their input columns. Rows with null or duplicate ids are
processed like any other document, and every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from crossfoot.llm.decontamination import drop_contaminated
from crossfoot.llm.language import filter_by_language_score, train_language_model
from crossfoot.llm.line_templates import drop_recurring_lines
from crossfoot.llm.queries import table, training_pieces
from crossfoot.llm.simhash import drop_near_duplicates
from crossfoot.schemas import unique_column_name
from crossfoot.session import resolve_work_dir


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the documents' labels and drop documents whose language is ambiguous.

    Null texts and texts with no letters are dropped. If no document has a label, only those are dropped.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines whose template recurs across documents, and drop documents left blank as a result.

    `n_chars` is recomputed for modified texts. Documents with no removed lines are kept, even if null or empty.
    """
    dropped_count_col = unique_column_name(docs, "_dropped_lines")
    is_modified = col(dropped_count_col) > 0
    cleaned = drop_recurring_lines(docs, count_column=dropped_count_col).filter(
        ~is_modified | col("text").rlike(r"\S")
    )
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn(
            "n_chars", when(is_modified, length("text")).otherwise(col("n_chars"))
        )
    return cleaned.drop(dropped_count_col)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id per group. Texts without words form one group."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the `benchmark` table. Null and empty texts are kept."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into one row per chunk, with its ids and position. Null text is treated as empty."""
    return training_pieces(docs)


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the packed chunks.

    Each stage's output is written to a Parquet directory named after the stage and read back. These are
    created under `work_dir`, which defaults to a new directory inside `spark.checkpoint.dir`.
    """
    docs = table(spark, sf_dir, "documents")
    output_dir = resolve_work_dir(spark, work_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
