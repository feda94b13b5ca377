"""Tests for the byte-level CNN and language identification on synthetic languages."""

import random

import numpy as np
import pytest

from crossfoot.llm import byte_cnn
from crossfoot.llm.language import (
    UNDETERMINED,
    filter_by_language_score,
    train_language_model,
    with_language,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows

LABELLED_DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"
# The first two languages have the same letter frequencies and differ only in letter order.
SYLLABLES_BY_LANGUAGE = {
    "cv": "ka lo mi ne su".split(),
    "vc": "ak ol im en us".split(),
    "ru": "да не по ро ст".split(),
}


def generate_language_text(language, seed, num_words=30):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES_BY_LANGUAGE[language], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def labelled(spark):
    sizes = {"cv": 400, "vc": 40, "ru": 10}
    rows = [
        (seed, generate_language_text(language, seed), language)
        for language, size in sizes.items()
        for seed in range(size)
    ]
    return documents(
        spark,
        [*rows, (1, None, "cv"), (2, "123", "digits"), (3, "unlabelled", None)],
        LABELLED_DOCUMENTS_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(
        labelled, sample_documents=120, filters_per_width=8, steps=150
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = (
        rng.normal(size=(byte_cnn.TAPS, 256, 4)),
        rng.normal(size=(4, 3)),
        rng.normal(size=3),
    )
    windows = rng.integers(256, size=(6, byte_cnn.WINDOW), dtype=np.uint8)
    labels = rng.integers(3, size=6)
    direction = [rng.normal(size=weight.shape) for weight in weights]

    def compute_loss(step):
        network = byte_cnn.ByteCNN(
            *(
                weight + step * delta
                for weight, delta in zip(weights, direction, strict=True)
            )
        )
        return -np.log(network.probabilities(windows)[np.arange(6), labels]).mean()

    gradients = byte_cnn.compute_gradients(weights, windows, labels)
    directional_derivative = sum(
        (gradient * delta).sum()
        for gradient, delta in zip(gradients, direction, strict=True)
    )
    assert (compute_loss(1e-3) - compute_loss(-1e-3)) / 2e-3 == pytest.approx(
        directional_derivative, rel=1e-2
    )


def test_predicts_language_of_unseen_texts(spark, model):
    rows = [
        (seed, generate_language_text(language, 1000 + seed, 5).upper(), language)
        for language in SYLLABLES_BY_LANGUAGE
        for seed in range(100)
    ]
    predictions = with_language(
        documents(spark, rows, LABELLED_DOCUMENTS_SCHEMA), model
    )
    assert model.languages == ("cv", "ru", "vc")
    assert (
        predictions.filter("lang = lang_pred AND score BETWEEN 0.5 AND 1").count()
        >= 297
    )
    assert get_physical_plan(predictions).count("guess(") == 1


def test_prediction_uses_full_text_and_is_independent_of_batching(spark, model):
    mostly_vc_text = f"{generate_language_text('cv', 1, 20_000)} {generate_language_text('vc', 2, 60_000)}"
    rows = [
        (0, mostly_vc_text),
        *((seed, generate_language_text("cv", seed, 1)) for seed in range(1, 30)),
    ]
    docs = documents(spark, rows)
    partitioned_rows, coalesced_rows = (
        collect_sorted_rows(with_language(df, model).drop("text"))
        for df in (docs, docs.coalesce(1))
    )
    assert partitioned_rows == coalesced_rows
    assert partitioned_rows[0] == (0, "vc", pytest.approx(0.75, abs=0.03))


def test_training_is_independent_of_partitioning(labelled):
    coalesced_model, partitioned_model = (
        train_language_model(df, 50, 2, 5) for df in (labelled.coalesce(1), labelled)
    )
    assert all(
        np.array_equal(*pair)
        for pair in zip(coalesced_model.weights, partitioned_model.weights, strict=True)
    )


def test_texts_without_letters_are_undetermined(spark, model):
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_DOCUMENTS, (20, "12 + 3 €😀")])
    )
    predictions = with_language(docs, model)
    undetermined = predictions.filter(predictions.lang_pred == UNDETERMINED).select(
        "doc_id", "score"
    )
    assert collect_sorted_rows(undetermined) == [
        (doc_id, 0.0) for doc_id in (None, 1, 2, 3, 20)
    ]
    assert (
        predictions.count()
        == docs.count()
        == filter_by_language_score(docs, model, min_score=0).count() + 5
    )
    assert_conflicting_columns_preserved(filter_by_language_score(docs, model))


def test_rejects_evenly_mixed_languages(spark, model):
    mixed_text = " ".join(
        generate_language_text(language, 0, 200).encode()[:640].decode(errors="ignore")
        for language in SYLLABLES_BY_LANGUAGE
    )
    filtered_df = filter_by_language_score(
        documents(spark, [(1, mixed_text), (2, generate_language_text("ru", 5))]), model
    )
    assert collect_sorted_rows(filtered_df.select("doc_id")) == [(2,)]


def test_rejects_unseen_scripts_but_allows_short_quotations(spark, model):
    greek = "αυτό είναι ένα κείμενο " * 9
    chinese = "这是一段文字" * 20
    docs = documents(
        spark,
        [
            (1, greek),
            (2, chinese),
            (3, f"{generate_language_text('cv', 3)} {chinese[:6]} 😀"),
        ],
    )
    assert (
        collect_sorted_rows(
            with_language(docs, model).filter("doc_id < 3").select("score")
        )
        == [(0.0,)] * 2
    )
    assert collect_sorted_rows(
        filter_by_language_score(docs, model).select("doc_id")
    ) == [(3,)]


def test_handles_no_usable_training_data_and_empty_input(spark, model):
    docs = documents(
        spark, [(1, "words", None), (2, "", "cv")], LABELLED_DOCUMENTS_SCHEMA
    )
    untrained_model = train_language_model(docs)
    assert (
        collect_sorted_rows(
            with_language(docs, untrained_model).select("lang_pred", "score")
        )
        == [(UNDETERMINED, 0.0)] * 2
    )
    assert collect_sorted_rows(filter_by_language_score(docs, untrained_model)) == [
        (1, "words", None)
    ]
    assert with_language(documents(spark, []), model).collect() == []
