"""Fuzzy matching of strings at edit distance 1, without a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    length,
    levenshtein,
    lit,
    overlay,
    sequence,
    struct,
    xxhash64,
)

from crossfoot.operators.joins import lookup
from crossfoot.operators.lineage import checkpoint


def with_deletion_variants(df: DataFrame, text: Column) -> DataFrame:
    """Explode non-empty `text` into single-character deletions: the position `gap` and the remaining string `rest`.

    Two distinct strings differ in exactly one character if they share both `gap` and `rest`.
    """
    exploded = df.withColumn("gap", explode(sequence(lit(1), length(text))))
    return exploded.withColumn("rest", overlay(text, lit(""), col("gap"), 1))


def find_single_edit_pairs(texts: DataFrame) -> DataFrame:
    """Return each pair (`text`, `other`) of values in the `text` column at edit distance 1, exactly once.

    An edit inserts, deletes or substitutes one code point. Empty strings are ignored. Only true matches
    share a join key, so the cost scales with the string lengths and the result size.
    """
    text = col("text")
    texts = checkpoint(texts.select(text).filter(text != "").distinct())
    deletions = with_deletion_variants(texts, text)
    substitution_key = xxhash64("gap", "rest")
    deletion_key = xxhash64("rest")
    probes = deletions.select(
        text, explode(array(substitution_key, deletion_key)).alias("key")
    )
    targets = (
        deletions.select(text, substitution_key)
        .union(texts.select(text, xxhash64(text)))
        .toDF("other", "key")
    )
    is_ordered = struct(length(text), text) > struct(
        length("other"), col("other").alias("text")
    )
    is_match = is_ordered & (levenshtein(text, "other", 1) == 1)
    return (
        lookup(probes, targets, "key", "inner", where=is_match).drop("key").distinct()
    )
