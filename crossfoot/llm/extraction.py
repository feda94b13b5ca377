"""Extract the main text of web pages by removing substrings repeated across pages of the same host.

A suffix array over the concatenated token streams of a host's distinct pages finds the repeated
substrings. Large hosts are first split into size-bounded shards. A substring that appears on a given
fraction of the host's pages reaches that fraction in at least one shard, so the per-shard results form
a complete candidate set. Candidates are then counted exactly across all shards, so sharding does not
affect the result. A host's boilerplate is at most a few pages long and is joined to each of its pages.

The fraction threshold applies only to short phrases, which can repeat by chance. Long substrings and whole
blocks only need to appear on a few pages, regardless of host size. They are joined back as per-page spans.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    explode,
    greatest,
    listagg,
    lit,
    lower,
    nullif,
    octet_length,
    pmod,
    regexp_extract,
    sequence,
    xxhash64,
)

from crossfoot.llm.article import (
    RepeatedSpan,
    extract_article_text,
    iter_ngrams,
    tokenize_page,
)
from crossfoot.llm.batches import (
    compress_text,
    decompress_texts,
    iter_chunk_slices,
    text_or_empty,
)
from crossfoot.llm.host_repeats import decode_spans, find_repeated_spans
from crossfoot.llm.html_blocks import Page
from crossfoot.llm.suffix_array import find_repeated_phrases
from crossfoot.operators.joins import lookup
from crossfoot.operators.lineage import checkpoint, observing
from crossfoot.session import get_shuffle_partitions

_CHUNK_BYTES = 4 * 2**20
# In a shard of only a page or two, every substring would be a candidate.
_MIN_SHARD_BYTES = 2**18
_URL_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]*)"


@dataclass(frozen=True)
class BoilerplateRules:
    """Thresholds for classifying a substring as boilerplate. A host's pages with identical text count once.

    Attributes:
        min_tokens: minimum substring length, including the two markup tokens around each block.
        min_share: minimum fraction of the host's pages that contain it; at least two pages are required.
        widespread_share: minimum fraction inside `<article>` or `<main>`, which explicitly mark text as content.
        widespread_pages: minimum page count inside those elements.
        shard_bytes: maximum bytes of HTML per suffix array. Affects performance, not results.
        long_tokens: length from which only `min_pages` (`widespread_pages` in an article) is required, with no fraction.
        min_pages: minimum page count for a long substring or, outside an article, a whole block.
    """

    min_tokens: int = 5
    min_share: float = 0.5
    widespread_share: float = 0.8
    widespread_pages: int = 4
    shard_bytes: int = 4 * 2**20
    long_tokens: int = 12
    min_pages: int = 3


def extract_main_text(
    pages: DataFrame, rules: BoilerplateRules = BoilerplateRules()
) -> DataFrame:
    """Return page_id, url, text and repeated_words for each row of `pages` (page_id, url, html).

    `text` is the article, with character references decoded, whitespace collapsed within each block, and
    blocks in page order separated by a blank line. It is empty if the HTML is null or has no article.
    `repeated_words` counts the page's words that are repeated across its host. A page with no host, or
    the only page of its host, is filtered by markup alone. Other columns are ignored.
    """

    def extract_articles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            texts, repeated_word_counts = [], []
            columns = (
                batch[name].to_pylist() for name in ("html", "boilerplate", "places")
            )
            for html, encoded_phrases, encoded_spans in zip(*columns, strict=True):
                entries = (
                    (line.split(" ") for line in encoded_phrases.split("\n"))
                    if encoded_phrases
                    else ()
                )
                boilerplate = {
                    tuple(phrase): is_widespread == "true"
                    for is_widespread, *phrase in entries
                }
                repeats = [
                    RepeatedSpan(
                        start,
                        stop,
                        count,
                        count >= rules.min_pages,
                        is_long and count >= rules.widespread_pages,
                    )
                    for start, stop, count, is_long in decode_spans(encoded_spans)
                ]
                text, repeated_words = extract_article_text(
                    Page(html), boilerplate, rules.min_tokens, repeats
                )
                texts.append(text)
                repeated_word_counts.append(repeated_words)
            yield batch.select(["page_id", "url"]).append_column(
                "text", texts
            ).append_column("repeated_words", repeated_word_counts)

    shards = _shard_distinct_streams(pages, rules.shard_bytes).groupBy("host", "shard")
    phrase_counts = _count_phrases(shards, rules)
    repeated_spans = find_repeated_spans(shards, rules.long_tokens)
    # Union both results so that they reuse the same shuffle and the pages are parsed once for both.
    combined = checkpoint(
        phrase_counts.unionByName(repeated_spans, allowMissingColumns=True)
    )
    entry = concat_ws(" ", col("is_widespread").cast("string"), "phrase")
    common_phrases = _filter_common_phrases(
        combined.select(*phrase_counts.columns).dropna(), rules
    )
    boilerplate_by_host = checkpoint(
        common_phrases.groupBy("host").agg(listagg(entry, "\n").alias("boilerplate"))
    )
    spans_by_digest = combined.filter(octet_length("places") > 0).select(
        "digest", "places"
    )
    spans_by_page = checkpoint(
        lookup(
            combined.select("page", "digest").dropna(),
            spans_by_digest,
            "digest",
            "inner",
        ).drop("digest")
    )

    keyed_pages = _with_page_keys(pages, "page_id", "url")
    schema = (
        keyed_pages.select("page_id", "url").schema.toDDL()
        + ", text string, repeated_words long"
    )
    return lookup(
        lookup(keyed_pages, spans_by_page, "page"), boilerplate_by_host, "host"
    ).mapInArrow(extract_articles, schema)


def find_host_boilerplate(
    pages: DataFrame, rules: BoilerplateRules = BoilerplateRules()
) -> DataFrame:
    """Return (host, phrase, pages, is_widespread) for each `min_tokens` phrase on at least `min_share` of a host's pages.

    This covers host-wide phrases only. `extract_main_text` also removes long substrings and blocks on fewer pages.
    """
    shards = _shard_distinct_streams(pages, rules.shard_bytes).groupBy("host", "shard")
    return _filter_common_phrases(checkpoint(_count_phrases(shards, rules)), rules)


def _count_phrases(shards: GroupedData, rules: BoilerplateRules) -> DataFrame:
    """Count the `pages` per `host` that contain each `phrase` reaching `min_share` in at least one shard."""

    def find_candidates(shard: pa.Table) -> pa.Table:
        streams = decompress_texts(shard["stream"])
        is_single_shard = shard["shards"][0].as_py() == 1
        # Subtract an epsilon so that rounding error cannot drop a phrase exactly at the threshold.
        min_pages = max(rules.min_share * len(streams) - 1e-6, 1 + is_single_shard)
        phrases = (
            find_repeated_phrases(streams, rules.min_tokens, min_pages)
            if len(streams)
            else []
        )
        return _prepend_group_key(
            shard, ["host", "shards"], phrase=pa.array(phrases, pa.string())
        )

    def count_candidates(shard: pa.Table, candidate_table: pa.Table) -> pa.Table:
        candidate_phrases = {
            tuple(phrase.split(" ")) for phrase in candidate_table["phrase"].to_pylist()
        }
        page_counts = Counter()
        for stream in (
            decompress_texts(shard["stream"]).to_pylist() if candidate_phrases else ()
        ):
            # Count the empty phrase once per page to get the host's total page count.
            page_counts.update(
                [
                    (),
                    *candidate_phrases.intersection(
                        iter_ngrams(stream.split(" "), rules.min_tokens)
                    ),
                ]
            )
        phrases = pa.array(map(" ".join, page_counts), pa.string())
        return _prepend_group_key(
            shard,
            ["host"],
            phrase=phrases,
            pages=pa.array(page_counts.values(), pa.int64()),
        )

    shard_candidates = shards.applyInArrow(
        find_candidates, "host string, shards long, phrase string"
    )
    replicated_candidates = (
        shard_candidates.distinct()
        # These few rows are about to be replicated to every shard; repartition so that one task doesn't do it all.
        .repartition(
            get_shuffle_partitions(shard_candidates.sparkSession), "host", "phrase"
        ).select(
            "host",
            explode(sequence(lit(0), col("shards") - 1)).alias("shard"),
            "phrase",
        )
    )
    return (
        shards.cogroup(replicated_candidates.groupBy("host", "shard"))
        .applyInArrow(count_candidates, "host string, phrase string, pages long")
        .groupBy("host", "phrase")
        .agg(F.sum("pages").alias("pages"))
    )


def _filter_common_phrases(
    phrase_counts: DataFrame, rules: BoilerplateRules
) -> DataFrame:
    host_totals = phrase_counts.filter(col("phrase") == "").select(
        "host", col("pages").alias("host_pages")
    )

    def meets_threshold(min_share: float, min_pages: int) -> Column:
        return col("pages") >= greatest(col("host_pages") * min_share, lit(min_pages))

    return (
        phrase_counts.join(host_totals, "host")
        .filter((col("phrase") != "") & meets_threshold(rules.min_share, 2))
        .withColumn(
            "is_widespread",
            meets_threshold(rules.widespread_share, rules.widespread_pages),
        )
        .drop("host_pages")
    )


def _extract_host() -> Column:
    """Extract the URL's lowercase host without the "www." prefix, or null if there is no host."""
    return nullif(
        regexp_extract(lower(text_or_empty("url")), _URL_HOST_PATTERN, 1), lit("")
    )


def _with_page_keys(pages: DataFrame, *columns: str) -> DataFrame:
    """Select `columns`, `host` and `html`, and add a `page` key hashed from the host and HTML."""
    pages_with_host = pages.select(
        *columns, _extract_host().alias("host"), text_or_empty("html").alias("html")
    )
    return pages_with_host.withColumn("page", xxhash64("host", "html"))


def _shard_distinct_streams(pages: DataFrame, shard_bytes: int) -> DataFrame:
    """Deduplicate each host's token streams and partition by `host` and `shard`. `shards` is the host's shard count.

    Each `stream` is compressed with `compress_text`. Extra rows with a null stream map each `page` to its stream's `digest`.
    """

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Deduplicate before the shuffle so that heavily duplicated pages don't skew a single shard.
        seen_digests, seen_pages = set(), set()
        for batch in _split_batches(batches):
            rows = []
            for row in batch.to_pylist():
                if row["page"] in seen_pages or not (
                    stream := " ".join(tokenize_page(Page(row.pop("html"))))
                ):
                    continue
                row["digest"] = (
                    xxhash.xxh64_intdigest(f"{row['host']} {stream}".encode()) >> 1
                )
                rows += (
                    [row]
                    if row["digest"] in seen_digests
                    else [row, row | {"page": None, "stream": compress_text(stream)}]
                )
                seen_digests.add(row["digest"])
                seen_pages.add(row["page"])
            string_type = batch["html"].type
            long_type = pa.int64()
            binary_type = (
                pa.large_binary()
                if pa.types.is_large_string(string_type)
                else pa.binary()
            )
            schema = pa.schema(
                {
                    "host": string_type,
                    "shards": long_type,
                    "page": long_type,
                    "digest": long_type,
                    "stream": binary_type,
                }
            )
            yield pa.RecordBatch.from_pylist(rows, schema)

    keyed_pages = _with_page_keys(pages).dropna(subset="host")
    return (
        lookup(keyed_pages, _find_large_hosts(keyed_pages, shard_bytes), "host")
        .fillna({"shards": 1})
        .mapInArrow(
            tokenize, "host string, shards long, page long, digest long, stream binary"
        )
        .withColumn("shard", pmod(coalesce("page", "digest"), col("shards")))
        .repartition("host", "shard")
        .distinct()
    )


def _find_large_hosts(pages: DataFrame, max_shard_bytes: int) -> DataFrame:
    """Return the number of `shards` for each host larger than `max_shard_bytes` or the average partition size."""
    host_sizes = pages.groupBy("host").agg(F.sum(octet_length("html")).alias("bytes"))
    host_sizes, metrics = observing(
        checkpoint, host_sizes, F.sum("bytes").alias("bytes")
    )
    avg_partition_bytes = (metrics["bytes"] or 0) // get_shuffle_partitions(
        pages.sparkSession
    )
    shard_bytes = min(max_shard_bytes, max(avg_partition_bytes, _MIN_SHARD_BYTES))
    num_shards = ceil(col("bytes") / shard_bytes)
    return host_sizes.filter(num_shards > 1).select("host", num_shards.alias("shards"))


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in iter_chunk_slices(batch["html"], _CHUNK_BYTES)
    )


def _prepend_group_key(
    group: pa.Table, key_cols: list[str], **columns: pa.Array
) -> pa.Table:
    """Build a table from `columns` with the group's key prepended to each row."""
    first_row_indices = pa.repeat(pa.scalar(0), len(next(iter(columns.values()))))
    return pa.table(
        {name: group[name].take(first_row_indices) for name in key_cols} | columns
    )
