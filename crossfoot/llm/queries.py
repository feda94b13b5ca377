"""Run the corpus operators with production settings on a directory of Parquet tables.

Texts and token ids are returned as digests, so results are cheap to compare across runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    collect_list,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    sort_array,
    struct,
    transform,
)

from crossfoot.functions.evaluation import evaluate_once
from crossfoot.llm import chat_template, language
from crossfoot.llm.decontamination import with_leaks
from crossfoot.llm.extraction import extract_main_text
from crossfoot.llm.hamming_search import find_nearest_codes, binarize_vector
from crossfoot.llm.line_templates import drop_recurring_lines
from crossfoot.llm.packing import pack_documents
from crossfoot.llm.personal_data import BASE_KINDS, with_pii_spans
from crossfoot.llm.simhash import cluster_near_duplicates
from crossfoot.llm.token_store import write_token_store
from crossfoot.llm.tokens import get_tokenizer_path
from crossfoot.session import resolve_work_dir

# Tokenizer files and their end-of-document token ids.
PACKING_VOCABULARY = "word_bpe_49k.json"
PACKING_END_ID = 1
STORE_VOCABULARY = "byte_bpe_50k.json"
STORE_END_ID = 2

NUM_NEIGHBORS = 10
# Vectors whose id is a multiple of this are used as queries.
QUERY_STRIDE = 100


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the 4096-token training sequences and the CRC-32 of its ids."""
    return training_pieces(
        table(spark, data_dir, "documents"), tokenizer_dir, keep_ids=False
    )


def training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None, keep_ids: bool = True
) -> DataFrame:
    """Run `pack_documents` with the production vocabulary."""
    return pack_documents(
        docs,
        get_tokenizer_path(PACKING_VOCABULARY, tokenizer_dir),
        PACKING_END_ID,
        keep_ids=keep_ids,
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template recurs across documents; return each cleaned text and its removed line count."""
    return drop_recurring_lines(
        table(spark, data_dir, "documents").select("doc_id", "text")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text, its length in code points, and the count of page words repeated on its host."""
    extracted = extract_main_text(table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "repeated_words",
    )


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Parse each path from `format_conversations` and return digests and sizes of its turns and loss text."""
    text = col("formatted")
    turns = col("turns")
    loss_text = col("trained")
    turn_texts = transform(
        turns, lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    parsed = (
        formatted.withColumn("turns", evaluate_once(chat_template.parse_turns(text)))
        .withColumn(
            "trained",
            evaluate_once(chat_template.extract_loss_text(text, col("loss_spans"))),
        )
        .withColumns(
            {
                "n_turns": array_size(turns),
                "plain": array_join(turn_texts, ""),
                "chars": length(text),
            }
        )
    )
    return _assemble_paths(
        parsed, texts=["plain", "trained"], counts=["n_turns", "chars"]
    ).select(
        "conv_id",
        "n_turns",
        sha2("plain", 256).alias("turns_sha256"),
        length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        col("chars").alias("formatted_chars"),
    )


def _assemble_paths(df: DataFrame, texts: list[str], counts: list[str]) -> DataFrame:
    """Return one row per path. Multi-row paths are merged because partial SHA-256 digests cannot be combined."""
    sorted_parts = (
        sort_array(collect_list(struct("start", name)))[name] for name in texts
    )
    split_paths = df.filter(~col("is_whole")).groupBy("conv_id", "leaf_id")
    merged_paths = split_paths.agg(
        *(array_join(parts, "") for parts in sorted_parts), *map(F.sum, counts)
    )
    return (
        df.filter("is_whole")
        .select("conv_id", "leaf_id", *texts, *counts)
        .union(merged_paths)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are `held_out` from training to measure accuracy."""
    fold = crc32(col("doc_id").cast("string")) % 4
    docs = table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", fold.eqNullSafe(2).alias("held_out")
    )
    model = language.train_language_model(docs.filter(~col("held_out")))
    return language.with_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def stored_documents(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, and read back each one's position, length and the CRC-32 of its ids."""
    docs = table(spark, data_dir, "documents")
    tokenizer_file = get_tokenizer_path(STORE_VOCABULARY, tokenizer_dir)
    store = write_token_store(
        docs, resolve_work_dir(spark, work_dir), tokenizer_file, STORE_END_ID
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest doc_id in its near-duplicate cluster."""
    clusters = cluster_near_duplicates(table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth embedding, find the ten nearest among all embeddings by Hamming distance on sign bits."""
    embeddings = table(spark, data_dir, "embeddings")
    codes = embeddings.select(
        col("vec_id").alias("id"), binarize_vector("embedding").alias("code")
    )
    return find_nearest_codes(
        codes, codes.filter(col("id") % QUERY_STRIDE == 0), NUM_NEIGHBORS
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents `contaminated` with a benchmark passage, and list the matching items and their positions."""
    annotated = with_leaks(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )
    return annotated.select(
        "doc_id", (array_size("leaks") > 0).alias("contaminated"), "leaks"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's span count per base kind, a digest of those spans, and all spans as `kind:start:end`."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("personal_data", lambda span: span["kind"].isin(*kinds))

    return with_pii_spans(
        table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            array_size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("personal_data")).alias("spans"),
    )
