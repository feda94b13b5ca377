"""Predict the probability that auditors reject a transaction, using logistic regression on past verdicts."""

import datetime
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_diff,
    exp,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    log1p,
    lower,
    some,
    struct,
    trim,
    weekday,
    when,
    xxhash64,
)

from crossfoot.defaults import YEAR
from crossfoot.functions.dates import utc_day, utc_hour
from crossfoot.functions.money import zero_if_null, total
from crossfoot.migration.balances import (
    filter_with_transaction_id,
    filter_by_transactions,
)
from crossfoot.migration.transform import (
    distinct_account_numbers,
    in_year,
    join_chart,
    with_day,
)
from crossfoot.operators.joins import lookup, split_for_grouping
from crossfoot.operators.lineage import checkpoint, observing

TRAIN_BEFORE = datetime.datetime(2024, 10, 1, tzinfo=datetime.UTC)

# Pseudocount that shrinks each source's rejection rate towards the overall rate.
_PRIOR_WEIGHT = 10
_REGULARISATION = 0.01
# Round weights to this many decimals to remove noise from floating-point summation order across tasks.
_DECIMALS = 4


def get_latest_verdicts(
    reviews: DataFrame, train_before: datetime.datetime
) -> DataFrame:
    """Return each transaction's latest non-null verdict and its `split` ("train" or "test")."""
    latest_review = F.max(struct("reviewed_at", "review_id", "is_rejected"))
    return (
        reviews.dropna(subset=["transaction_id", "is_rejected"])
        .groupBy("transaction_id")
        .agg(
            when(latest_review["reviewed_at"] < lit(train_before), "train")
            .otherwise("test")
            .alias("split"),
            latest_review["is_rejected"].alias("is_rejected"),
        )
    )


def _features(year: int) -> dict[str, Column]:
    """Build the model's features as aggregate expressions over a transaction's lines."""
    amount = col("amount")
    log_max_amount = log1p(zero_if_null(F.max(F.abs(amount))))
    posting_lag = date_diff(utc_day("posted_at"), "day")
    features = {
        "size": least(log_max_amount, lit(14)),
        "length": log(count("*")),
        "lateness": log1p(least(greatest(F.max(posting_lag), lit(0)), lit(60))),
        "riskiest_source": F.max(zero_if_null("source_odds")),
        "single_line": count("*") == 1,
        "unbalanced": total(amount) != 0,
        "whole_hundreds": some((amount != 0) & (amount.cast("double") % 100 == 0)),
        "missing_amount": some(amount.isNull()),
        "bad_date": some(~in_year(year)),
        "unknown_account": some(~col("is_known")),
        "posted_at_night": some(~utc_hour("posted_at").between(6, 21)),
        "dated_on_weekend": some(weekday("day") >= 5),
        "adjusts_another": some(isnotnull("related_id")),
    }
    return {name: zero_if_null(expr.cast("double")) for name, expr in features.items()}


def _compute_source_log_odds(lines: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Compute each reviewed `source`'s smoothed log-odds of rejection, relative to the overall log-odds."""
    counts, metrics = observing(
        checkpoint,
        filter_by_transactions(lines.select("transaction_id", "source"), verdicts)
        .distinct()
        .join(verdicts, "transaction_id")
        .groupBy("source")
        .agg(count("*").alias("reviewed"), count_if("is_rejected").alias("rejected")),
        ((total("rejected") + 1) / (total("reviewed") + 2)).alias("rate"),
    )
    base_rate = metrics["rate"]
    rate = (col("rejected") + _PRIOR_WEIGHT * base_rate) / (
        col("reviewed") + _PRIOR_WEIGHT
    )
    return counts.select(
        "source",
        log(rate / (1 - rate) * (1 - base_rate) / base_rate).alias("source_odds"),
    )


def _fit(training_data: DataFrame, feature_names: list[str]) -> Column:
    """Fit the model and return the rejection probability as an expression over the feature columns."""
    row_count, rejected_count = training_data.agg(
        count("*"), count_if("is_rejected")
    ).first()
    if rejected_count in (0, row_count):
        return lit((rejected_count + 1) / (row_count + 2))
    feature_columns = [col(name) for name in feature_names]
    examples = training_data.select(
        array_to_vector(array(*feature_columns)).alias("features"),
        col("is_rejected").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=_REGULARISATION).fit(examples)
    logit = lit(round(model.intercept, _DECIMALS))
    for weight, feature in zip(
        model.coefficients.toArray().tolist(), feature_columns, strict=True
    ):
        logit += round(weight, _DECIMALS) * feature
    return 1 / (1 + exp(-logit))


def predict_rejection_risk(
    journal: DataFrame,
    accounts: DataFrame,
    reviews: DataFrame,
    train_before: datetime.datetime = TRAIN_BEFORE,
    year: int = YEAR,
) -> DataFrame:
    """Predict each transaction's rejection `risk`, training only on verdicts given before `train_before`."""
    features = _features(year)
    verdicts = checkpoint(get_latest_verdicts(reviews, train_before))
    lines = filter_with_transaction_id(journal).withColumn(
        "source", xxhash64(lower(trim("source_system")))
    )
    lines = lookup(
        lines,
        _compute_source_log_odds(lines, verdicts.filter(col("split") == "train")),
        "source",
    )
    feature_dfs = (
        subset.groupBy("transaction_id")
        .agg(*(expr.alias(name) for name, expr in features.items()))
        .join(verdicts, "transaction_id", "left")
        for subset in split_for_grouping(
            join_chart(with_day(lines), distinct_account_numbers(accounts)),
            "transaction_id",
        )
    )
    transactions = checkpoint(
        reduce(DataFrame.union, feature_dfs).fillna({"split": "unlabelled"})
    )
    risk = _fit(
        checkpoint(transactions.filter(col("split") == "train")), list(features)
    )
    return transactions.select(
        "transaction_id", "split", "is_rejected", risk.alias("risk")
    )
