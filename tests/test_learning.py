"""Test the models for holdout accuracy, data leakage and reproducibility."""

import calendar
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from crossfoot.learning import anomalies, behaviour, queries, risk, suggestions
from crossfoot.migration.quality import migrated_lines
from crossfoot.operators.joins import split_for_grouping
from crossfoot.operators.lineage import checkpoint
from crossfoot.sources.export import Export
from tests.support import (
    assert_same_rows,
    make_dataframe,
    rows_per_task,
    get_sample_export_dir,
)


@pytest.fixture(scope="module")
def export(spark):
    return Export(spark, get_sample_export_dir("sf0.01"))


@pytest.fixture(scope="module")
def clean_lines(export):
    return checkpoint(migrated_lines(export.journal, export.accounts))


def compute_roc_auc(scores: pd.Series, is_positive: pd.Series) -> float:
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    return (scores.rank()[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def test_suggestions_meet_holdout_accuracy_threshold(spark, export):
    predictions_pdf = queries.suggest_accounts(spark, export.folder).toPandas()
    holdout_pdf = predictions_pdf[predictions_pdf.is_known]
    assert predictions_pdf.suggested_number.notna().all()
    assert (holdout_pdf.suggested_number == holdout_pdf.account_number).mean() > 0.65


def test_suggestions_use_full_memo_ignore_case_and_predict_only_trained_accounts(spark):
    def make_line(account_number, memo, posted_at="2024-10-31T23:59"):
        return 1, None, account_number, "5.00", posted_at, "till", None, memo

    train_rows = [
        make_line(10, "rent march #1"),
        make_line(10, "rent april"),
        make_line(20, "diesel fill"),
        make_line(10, None),
    ]
    test_rows = [
        make_line(30, "DIESEL Fill #7", "2024-11-01T00:00"),
        make_line(99, "padding " * 3000 + "diesel"),
        (None,),
    ]
    accounts = make_dataframe(spark, "accounts", [(10,), (20,), (20,), (30,)])
    predictions_df = suggestions.predict_accounts(
        make_dataframe(spark, "journal_entries", train_rows * 5 + test_rows), accounts
    )
    actual_df = predictions_df.select("account_number", "is_known", "suggested_number")
    assert_same_rows(actual_df, [(30, True, 20), (99, False, 20), (None, False, 10)])
    untrained_df = suggestions.predict_accounts(
        make_dataframe(spark, "journal_entries", test_rows), accounts
    )
    assert_same_rows(untrained_df.select("suggested_number"), [(None,)] * 3)


def test_risk_model_meets_holdout_auc_threshold_without_label_leakage(spark, export):
    scores_df = queries.review_risk_scores(spark, export.folder)
    holdout_pdf = scores_df.where("split = 'test'").toPandas()
    assert compute_roc_auc(holdout_pdf.risk, holdout_pdf.is_rejected) > 0.8

    is_holdout = col("reviewed_at") >= lit(risk.TRAIN_BEFORE)
    flipped_labels_df = export.table("transaction_reviews").withColumn(
        "is_rejected", col("is_rejected") != is_holdout
    )
    rescored_df = risk.predict_rejection_risk(
        export.journal.repartition(3), export.accounts, flipped_labels_df
    )
    assert_same_rows(rescored_df.drop("is_rejected"), scores_df.drop("is_rejected"))


def test_risk_model_distinguishes_rare_sources_at_high_cardinality(spark):
    samples = [
        (source, (source + i) % 4 == 0 or source < 5)
        for source in range(38)
        for i in range(20)
    ]
    samples += [(38, True), (39, False)] * 5
    lines = [
        (txn_id, "2024-01-02", 10, 5, None, f"system {source}")
        for txn_id, (source, _) in enumerate(samples)
    ]
    reviews = [
        (txn_id, txn_id, "2024-02-01", is_rejected)
        for txn_id, (_, is_rejected) in enumerate(samples)
    ]
    journal = make_dataframe(spark, "journal_entries", lines)
    accounts = make_dataframe(spark, "accounts", [(10,)])
    scores_df = risk.predict_rejection_risk(
        journal, accounts, make_dataframe(spark, "transaction_reviews", reviews)
    )
    always_rejected_risk, never_rejected_risk = (
        row.risk for row in scores_df.orderBy("transaction_id").tail(2)
    )
    assert always_rejected_risk > never_rejected_risk + 0.2


def test_split_for_grouping_sizes_partitions_by_row_count_and_keeps_hot_key_distributed(
    spark, monkeypatch
):
    monkeypatch.setattr("crossfoot.session._ROWS_PER_TASK", 50_000)
    lines_df = spark.range(0, 900_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, NULL, id div 3) AS transaction_id"
    )
    regular_sizes, hot_sizes = map(
        rows_per_task, split_for_grouping(lines_df, "transaction_id")
    )
    assert (len(regular_sizes), sum(regular_sizes), len(hot_sizes), sum(hot_sizes)) == (
        18,
        600_000,
        8,
        300_000,
    )
    assert max(regular_sizes + hot_sizes) <= 50_000


def test_risk_scores_are_unchanged_when_large_transactions_are_treated_as_hot_keys(
    spark, awkward, monkeypatch
):
    expected_df = queries.review_risk_scores(spark, awkward)
    monkeypatch.setattr("crossfoot.operators.joins._SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr("crossfoot.operators.joins._HITS_PER_SALT", 2)
    assert_same_rows(queries.review_risk_scores(spark, awkward), expected_df)


def test_transaction_label_comes_from_latest_decided_review(spark, awkward):
    scores_df = queries.review_risk_scores(spark, awkward)
    assert all(0 <= row.risk <= 1 for row in scores_df.collect())
    expected = [
        (3, "test", True),
        (500, "train", True),
        (501, "train", True),
        (502, "train", False),
    ]
    assert_same_rows(scores_df.where("split <> 'unlabelled'").drop("risk"), expected)


def test_clusters_are_compact_and_deterministic(clean_lines):
    clusters_df = behaviour.cluster_accounts(clean_lines)
    assert_same_rows(
        behaviour.cluster_accounts(clean_lines.repartition(3)), clusters_df
    )

    lines_pdf = clean_lines.where("debit_amount + credit_amount > 0").toPandas()
    lines_pdf["is_debit"] = lines_pdf.debit_amount > 0
    lines_pdf["digits"] = np.log10(
        (lines_pdf.debit_amount + lines_pdf.credit_amount).astype(float) * 100
    )
    by_account = lines_pdf.groupby("account_number")
    features = pd.concat(
        [
            np.log10(by_account.size()),
            by_account.is_debit.mean(),
            by_account.digits.mean(),
        ],
        axis=1,
    )
    actual_pdf = clusters_df.toPandas().set_index("account_number").sort_index()
    np.testing.assert_allclose(actual_pdf.drop(columns="cluster"), features)

    scaled_features = (features - features.mean()) / features.std()
    residuals = scaled_features - scaled_features.groupby(actual_pdf.cluster).transform(
        "mean"
    )
    assert set(actual_pdf.cluster) == set(range(8))
    assert (residuals**2).sum().sum() < 0.25 * (scaled_features**2).sum().sum()


@pytest.mark.parametrize("amounts, clusters", [((5, -5), 2), ((5,), 1)])
def test_clustering_handles_fewer_accounts_than_clusters(spark, amounts, clusters):
    rows = [
        (account, max(amount, 0), max(-amount, 0))
        for account, amount in enumerate(amounts)
    ]
    lines_df = spark.createDataFrame(
        rows, "account_number long, debit_amount long, credit_amount long"
    )
    assert {
        row.cluster for row in behaviour.cluster_accounts(lines_df).collect()
    } == set(range(clusters))


def test_forecast_beats_naive_baseline_without_target_leakage(clean_lines):
    forecast_df = behaviour.forecast_december(clean_lines)
    forecast_pdf = (
        forecast_df.toPandas().set_index("account_number").sort_index().astype(float)
    )

    turnover = (col("debit_amount") + col("credit_amount")).cast("double")
    lines_pdf = clean_lines.withColumns(
        {"month": F.month("transaction_date"), "size": turnover}
    ).toPandas()
    monthly_pdf = (
        lines_pdf.pivot_table("size", "account_number", "month", "sum")
        .dropna(subset=range(1, 12))
        .fillna(0)
    )
    np.testing.assert_allclose(
        forecast_pdf[["november_turnover", "december_turnover"]], monthly_pdf[[11, 12]]
    )
    assert (forecast_pdf.predicted_turnover - monthly_pdf[12]).abs().median() < 0.8 * (
        monthly_pdf[11] - monthly_pdf[12]
    ).abs().median()

    without_december_df = behaviour.forecast_december(
        clean_lines.where("month(transaction_date) < 12")
    )
    assert_same_rows(
        without_december_df.drop("december_turnover"),
        forecast_df.drop("december_turnover"),
    )


def test_forecast_follows_steady_growth_and_ignores_outlier(spark):
    def make_monthly_lines(account, month):
        amount = f"{1000 * 1.05**month * calendar.monthrange(2024, month)[1]:.2f}"
        if (account, month) == (3, 11):
            amount = "999999999999999.99"
        return [
            (None, f"2024-{month:02d}-15", account, sign + amount) for sign in ("", "-")
        ]

    # Account 4 is missing June, and no account has December data.
    account_months = [
        (account, month)
        for account in range(1, 5)
        for month in range(1, 12)
        if (account, month) != (4, 6)
    ]
    journal = make_dataframe(
        spark,
        "journal_entries",
        [line for key in account_months for line in make_monthly_lines(*key)],
    )
    accounts = make_dataframe(
        spark, "accounts", [(account,) for account in range(1, 5)]
    )
    forecast = behaviour.forecast_december(migrated_lines(journal, accounts)).collect()
    assert sorted((row.account_number, row.december_turnover) for row in forecast) == [
        (1, 0),
        (2, 0),
        (3, 0),
    ]
    assert [row.predicted_turnover for row in forecast] == pytest.approx(
        [2 * 1000 * 1.05**12 * 31] * 3, rel=0.01
    )


def test_injected_anomalies_score_highest_with_expected_reason(spark):
    def make_transfer(
        txn_id,
        debit_account=1,
        credit_account=2,
        amount=50,
        posted_at="2024-03-01T10:00",
    ):
        legs = (debit_account, amount), (credit_account, -amount)
        return [
            (txn_id, "2024-03-01", account, value, posted_at, "till")
            for account, value in legs
        ]

    normal_rows = [
        line
        for txn_id in range(200)
        for line in make_transfer(txn_id, *[(1, 2), (3, 4)][txn_id % 2])
    ]
    anomalous_rows = (
        make_transfer(901, 1, 4)
        + make_transfer(902, amount=900_000)
        + make_transfer(903, posted_at="2024-04-20T03:00")
    )
    accounts = make_dataframe(
        spark, "accounts", [(account,) for account in range(1, 5)]
    )
    scores_df = anomalies.score_transactions(
        make_dataframe(spark, "journal_entries", normal_rows + anomalous_rows), accounts
    )
    top_anomalies_df = (
        scores_df.orderBy(desc("anomaly_score"))
        .limit(3)
        .select("transaction_id", "main_reason")
    )
    assert_same_rows(
        top_anomalies_df, [(901, "combination"), (902, "amount"), (903, "timing")]
    )


def test_detects_anomalies_on_lines_other_than_the_largest(spark):
    def make_split_payment(
        txn_id, accounts=(1, 2, 3, 4), middle_posted_at="2024-03-01T10:00"
    ):
        timestamps = [
            "2024-03-01T10:00",
            middle_posted_at,
            "2024-03-01T10:00",
            "2024-03-01T10:00",
        ]
        return [
            (txn_id, "2024-03-01", *line, "till")
            for line in zip(accounts, (30, 25, 20, -75), timestamps, strict=True)
        ]

    normal_rows = [
        line
        for txn_id in range(200)
        for line in make_split_payment(txn_id, [(1, 2, 3, 4), (5, 6, 7, 8)][txn_id % 2])
    ]
    anomalous_rows = make_split_payment(901, (1, 6, 3, 4)) + make_split_payment(
        902, middle_posted_at="2024-03-01T23:00"
    )
    accounts = make_dataframe(
        spark, "accounts", [(account,) for account in range(1, 9)]
    )
    scores_df = anomalies.score_transactions(
        make_dataframe(spark, "journal_entries", normal_rows + anomalous_rows), accounts
    )
    flagged_df = scores_df.where("anomaly_score > 5").select(
        "transaction_id", "main_reason"
    )
    assert_same_rows(flagged_df, [(901, "combination"), (902, "timing")])


def test_every_transaction_gets_one_finite_anomaly_score(spark, awkward):
    scores_df = queries.transaction_anomaly_scores(spark, awkward)
    expected_ids_df = (
        Export(spark, awkward).journal.select("transaction_id").dropna().distinct()
    )
    assert_same_rows(scores_df.select("transaction_id"), expected_ids_df)
    assert all(0 <= row.anomaly_score < math.inf for row in scores_df.collect())
