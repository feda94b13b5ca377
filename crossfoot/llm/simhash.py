"""Near-duplicate clustering based on the Hamming distance between SimHash fingerprints."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    lit,
    min_by,
    struct,
    xxhash64,
)

from crossfoot.llm.pigeonring import find_near_duplicate_pairs
from crossfoot.operators.components import connected_components
from crossfoot.operators.joins import lookup, selective_lookup
from crossfoot.operators.key_filter import KeyBloomFilter
from crossfoot.operators.lineage import checkpoint

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SEED = 42


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash fingerprint of UTF-8 text as a signed 64-bit integer.

    The text is lowercased (A-Z only) and split on ASCII whitespace. A bit is set if it is set in the
    XXH64 hash of more than half of the shingles, including duplicates. Text shorter than
    `shingle_words` is treated as a single shingle, and text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[start:] for start in range(min(shingle_words, len(words)))),
        strict=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )


def fingerprint_column(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return an expression for the `simhash` of the `text` column, treating null as empty text."""

    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text.as_py() or b"", shingle_words) for text in texts], pa.int64()
        )

    return simhash_udf(col("text").cast("binary"))


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return doc_id, fingerprint and component_id for each row of `docs` (doc_id, text).

    Documents are connected if their fingerprints differ in at most `max_distance` bits.
    `component_id` is the smallest doc_id in the connected component, and is null only if all of its
    ids are null. Texts with no words are duplicates of each other. Other columns are ignored.
    """
    clustered = _with_clusters(docs, shingle_words, max_distance)
    return clustered.select(
        "document.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one unchanged row per cluster, as defined by `cluster_near_duplicates`.

    The row with the smallest doc_id is kept, nulls last. Ties are broken by the hash of the text,
    then by the hash of the other columns.
    """
    members = _with_clusters(docs, shingle_words, max_distance).filter(col("size") > 1)
    members = checkpoint(members.select("document", "first"))
    duplicate_keys = members.filter(col("document") != col("first")).select("document")
    keyed_rows = docs.select(
        _document_key().alias("document"), struct("*").alias("row")
    )

    # Shuffle only the documents that may have a duplicate; the rest stay in their partition.
    member_filter = KeyBloomFilter(members, ["document"])
    deduplicated = (
        lookup(
            member_filter.candidates(keyed_rows),
            duplicate_keys,
            "document",
            "left_anti",
        )
        .groupBy("document")
        .agg(min_by("row", xxhash64(col("row").cast("string"))).alias("row"))
    )
    return member_filter.others(keyed_rows).union(deduplicated).select("row.*")


def _document_key() -> Column:
    """Build a key that distinguishes documents even with null or duplicate ids. The one to keep sorts first."""
    return struct(
        col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        xxhash64("text").alias("digest"),
    )


def _with_clusters(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's `document` key and `fingerprint`, with its cluster's `first` document and `size`."""
    fingerprinted = checkpoint(
        docs.select(
            _document_key().alias("document"),
            fingerprint_column(shingle_words).alias("fingerprint"),
        )
    )
    # Deduplicate fingerprints so that the pair search processes each one only once.
    distinct_fingerprints = checkpoint(fingerprinted.select("fingerprint").distinct())
    labels = connected_components(
        find_near_duplicate_pairs(distinct_fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    labelled = selective_lookup(fingerprinted, labels, "fingerprint")
    labelled = checkpoint(
        labelled.withColumn("component", coalesce("component", "fingerprint"))
    )
    clusters = labelled.groupBy("component").agg(
        F.min("document").alias("first"), count("*").alias("size")
    )
    return selective_lookup(
        labelled, clusters.filter(col("size") > 1), "component"
    ).withColumns(
        {"first": coalesce("first", "document"), "size": coalesce("size", lit(1))}
    )
