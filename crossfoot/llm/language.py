"""Language identification with a byte-level convolutional network.

The network is trained on a bounded sample of labelled documents. Inference runs on all windows of
every text without a shuffle, and the predictions are averaged, weighted by each window's letter count.
Softmax predicts a known language for any input, so letters from scripts unseen in training lower the score.
"""

import string
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    greatest,
    length,
    lit,
    shiftrightunsigned,
    struct,
    substring,
    xxhash64,
)

from crossfoot.llm.batches import (
    per_worker,
    iter_chunk_slices,
    concat_ranges,
    text_or_empty,
)
from crossfoot.llm.byte_cnn import PADDING, STRIDE, WINDOW, ByteCNN, Weights, train
from crossfoot.operators.joins import lookup
from crossfoot.operators.lineage import checkpoint

UNDETERMINED = "und"
# Below this score, no language clearly dominates. A text split evenly between two languages still passes.
MIN_SCORE = 0.4

# Limits on the number of training documents and the characters sampled from each.
SAMPLE_DOCUMENTS = 8000
_EXCERPT_CHARS = 1000
_CHUNK_BYTES = 2 * 2**20

_LETTER = r"\p{L}"
# ASCII letters and all non-ASCII bytes count as letter bytes.
_IS_LETTER_BYTE = np.array(
    [byte >= 0x80 or chr(byte).isalpha() for byte in range(256)], np.uint8
)
# The UTF-8 lead byte approximates a character's script. Continuation bytes (0x80 to 0xBF) are shared across scripts.
_LEAD_BYTES = [
    string.ascii_letters.encode(),
    *(bytes([byte]) for byte in range(0xC0, 0x100)),
]
_NON_LEAD_BYTES = bytes(range(256)).translate(None, b"".join(_LEAD_BYTES))
# A script is known if it makes up at least this share of some language's letters. This excludes stray characters.
_MIN_SCRIPT_SHARE = 0.001


@dataclass(frozen=True)
class LanguageModel:
    """A classifier's language labels, network weights, and the lead bytes of its known scripts.

    All fields are empty if there was no usable training data.
    """

    languages: tuple[str, ...] = ()
    weights: Weights | None = None
    scripts: bytes = b""


def train_language_model(
    labelled_docs: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    filters_per_width: int = 32,
    steps: int = 600,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on the `text` and `lang` columns, skipping rows with no label or no letters.

    The sample contains at most `sample_documents` rows, roughly balanced across languages. Sampling
    is based on the text hash, so duplicates count once and the result is independent of row order.
    Increase `steps` and `filters_per_width` for more than about ten languages.
    """
    sample = _balanced_sample(labelled_docs, sample_documents, seed).toArrow()
    by_language = defaultdict(list)
    for language, excerpt in zip(
        sample["lang"].to_pylist(), _normalize_to_bytes(sample["excerpt"]), strict=True
    ):
        by_language[language].append(excerpt)
    if not by_language:
        return LanguageModel()
    languages = tuple(sorted(by_language))
    excerpts = [by_language[name] for name in languages]
    return LanguageModel(
        languages,
        train(excerpts, filters_per_width, steps, seed),
        _detect_scripts(excerpts),
    )


def _detect_scripts(texts_by_language: Iterable[list[bytes]]) -> bytes:
    lead_bytes = (
        b"".join(texts).translate(None, _NON_LEAD_BYTES) for texts in texts_by_language
    )
    counts = np.array(
        [
            np.bincount(np.frombuffer(buffer, np.uint8), minlength=256)
            for buffer in lead_bytes
        ]
    )
    shares = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return b"".join(
        script
        for script in _LEAD_BYTES
        if shares[:, list(script)].sum(axis=1).max() >= _MIN_SCRIPT_SHARE
    )


def _balanced_sample(
    labelled_docs: DataFrame, sample_size: int, seed: int
) -> DataFrame:
    docs = labelled_docs.select(
        col("lang").cast("string").alias("lang"), text_or_empty().alias("text")
    )
    docs = docs.filter(col("lang").isNotNull() & col("text").rlike(_LETTER))
    docs = docs.withColumn("digest", xxhash64("text", lit(seed)))
    language_counts = checkpoint(
        docs.groupBy("lang").agg(approx_count_distinct("digest").alias("texts"))
    )
    # Within each language, the sort key is uniformly distributed between 0 and its distinct text count.
    sort_key = col("digest").bitwiseAND(2**40 - 1) / 2**40 * col("texts")
    start = (
        shiftrightunsigned("digest", 40)
        % greatest(length("text") - _EXCERPT_CHARS, lit(1))
        + 1
    )
    return (
        lookup(docs, language_counts, "lang", "inner")
        .filter(sort_key <= sample_size / max(1, language_counts.count()))
        .select(
            sort_key.alias("turn"),
            "lang",
            substring("text", start.cast("int"), _EXCERPT_CHARS).alias("excerpt"),
        )
        .distinct()
        .orderBy("turn", "lang", "excerpt")
        .limit(sample_size)
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace `lang_pred` and `score`: the most likely language of the full `text` and its mean probability.

    The score is scaled by the share of letters in known scripts, so text entirely in unknown scripts scores 0.
    A text that is null or has no letters gets `und` and 0, as does every text if the model is
    untrained. Ties are broken by language sort order. All rows are preserved.
    """
    prediction = _predict_language(docs.sparkSession, model)
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows for which `with_language` predicts a language scoring at least `min_score`. Columns are unchanged.

    An untrained model cannot score texts, so it filters out only those with no letters.
    """
    if not model.languages:
        return docs.filter(text_or_empty().rlike(_LETTER))
    prediction = _predict_language(docs.sparkSession, model)
    return docs.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    if not model.languages:
        return struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    get_network = per_worker(spark, ByteCNN, *model.weights)
    languages = list(model.languages)
    scripts = model.scripts

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        probs = np.empty((len(texts), len(languages)))
        script_coverage = np.empty(len(texts))
        for chunk in iter_chunk_slices(texts, _CHUNK_BYTES):
            normalized = _normalize_to_bytes(texts[chunk])
            probs[chunk] = _predict_probabilities(get_network(), normalized)
            script_coverage[chunk] = [
                _share_in_scripts(text, scripts) for text in normalized
            ]
        has_letter = pc.match_substring_regex(texts, _LETTER)
        labels = pc.if_else(
            has_letter, pa.array(languages).take(probs.argmax(axis=1)), UNDETERMINED
        )
        scores = pc.if_else(
            has_letter,
            pa.array((probs.max(axis=1) * script_coverage).clip(0, 1).round(6)),
            0.0,
        )
        return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])

    return predict(text_or_empty())


def _normalize_to_bytes(texts: pa.Array) -> list[bytes]:
    return (
        pc.replace_substring(pc.utf8_lower(texts), "\n", " ")
        .cast(pa.large_binary())
        .to_pylist()
    )


def _share_in_scripts(text: bytes, scripts: bytes) -> float:
    lead_bytes = text.translate(None, _NON_LEAD_BYTES)
    return 1 - len(lead_bytes.translate(None, scripts)) / max(len(lead_bytes), 1)


def _predict_probabilities(network: ByteCNN, texts: list[bytes]) -> np.ndarray:
    """Return each text's language probabilities, averaged over its windows and weighted by letter count."""
    counts = np.array([len(text) // STRIDE + 1 for text in texts])
    # Pad each text with an extra stride so that its last window does not overlap the next text.
    padded = (
        (PADDING + text).ljust((count + 1) * STRIDE, PADDING)
        for text, count in zip(texts, counts, strict=True)
    )
    offsets = np.cumsum(counts) - counts
    all_windows = sliding_window_view(
        np.frombuffer(b"".join(padded), np.uint8), WINDOW
    )[::STRIDE]
    windows = all_windows[concat_ranges(offsets + np.arange(len(texts)), counts)]
    letter_counts = _IS_LETTER_BYTE.take(windows[:, :STRIDE]).sum(axis=1, keepdims=True)
    weighted_sums = np.add.reduceat(
        network.probabilities(windows) * letter_counts, offsets
    )
    return weighted_sums / np.maximum(np.add.reduceat(letter_counts, offsets), 1)
