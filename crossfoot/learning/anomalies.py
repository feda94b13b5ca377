"""Unsupervised anomaly scoring of transactions, based on frequencies in the journal.

Every score is a surprisal in bits: each additional bit means half the probability.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    date_diff,
    floor,
    greatest,
    inline,
    least,
    lit,
    log1p,
    log2,
    lower,
    signum,
    struct,
    trim,
    when,
    xxhash64,
)

from crossfoot.functions.dates import utc_day, utc_hour
from crossfoot.migration.balances import filter_with_transaction_id
from crossfoot.migration.transform import distinct_account_numbers, join_chart, with_day
from crossfoot.operators.joins import lookup
from crossfoot.operators.lineage import checkpoint

# Pseudocount added to each context's total to avoid overconfident estimates from few observations.
_SMOOTHING = 4

# Maps each feature (about a dozen buckets) to the context it is conditioned on: account or source system.
_FEATURE_CONTEXTS = {"size": "account", "hour": "source", "lag": "source"}


def _bits(count: Column, total_count: Column) -> Column:
    return log2((total_count + _SMOOTHING) / count)


def _signed_log_bucket(value: Column) -> Column:
    return (signum(value) * ceil(log1p(F.abs(value)))).cast("int")


def _extract_line_features(journal: DataFrame, accounts: DataFrame) -> DataFrame:
    return join_chart(
        with_day(filter_with_transaction_id(journal)),
        distinct_account_numbers(accounts),
    ).select(
        "transaction_id",
        "amount",
        when(col("is_known"), xxhash64("account_number")).alias("account"),
        xxhash64(lower(trim("source_system"))).alias("source"),
        _signed_log_bucket(col("amount")).alias("size"),
        floor(utc_hour("posted_at") / 3).cast("int").alias("hour"),
        _signed_log_bucket(date_diff(utc_day("posted_at"), "day")).alias("lag"),
    )


def _with_feature_surprisals(lines: DataFrame) -> DataFrame:
    """Add a `by_<feature>` column with the surprisal of the line's bucket given its context.

    All features in `_FEATURE_CONTEXTS` are counted in a single pass.
    """
    observations = (
        struct(
            lit(feature).alias("habit"),
            col(context).alias("context"),
            col(feature).alias("band"),
        )
        for feature, context in _FEATURE_CONTEXTS.items()
    )
    surprisal = _bits(
        col("count"), F.sum("count").over(Window.partitionBy("habit", "context"))
    )
    counts = (
        lines.select(inline(array(*observations)))
        .groupBy("habit", "context", "band")
        .count()
    )
    surprisals = checkpoint(
        counts.select("habit", "context", "band", surprisal.alias("surprise"))
    )
    for feature, context in _FEATURE_CONTEXTS.items():
        feature_surprisals = (
            surprisals.filter(col("habit") == feature)
            .drop("habit")
            .toDF(context, feature, f"by_{feature}")
        )
        lines = lookup(lines, feature_surprisals, [context, feature], null_safe=True)
    return lines


def _build_account_pairs(lines: DataFrame) -> DataFrame:
    """Pair each account in a transaction with the account that has the largest line on the opposite side.

    This covers every line while keeping the number of pairs linear in the number of accounts. Each
    pair includes the maximum amount and timing surprisals of its lines.
    """
    account = col("account")
    is_credit = col("is_credit")

    def get_top_account(side_filter: Column) -> Column:
        # Each window partition has at most two rows per account in the chart, regardless of transaction size.
        return F.max(when(side_filter, struct("largest", account))).over(
            Window.partitionBy("transaction_id")
        )["account"]

    return checkpoint(
        lines.groupBy(
            "transaction_id",
            account,
            (col("amount") < 0).eqNullSafe(True).alias("is_credit"),
        )
        .agg(
            F.max(F.abs("amount")).alias("largest"),
            F.max("by_size").alias("amount"),
            F.max(col("by_hour") + col("by_lag")).alias("timing"),
        )
        .withColumn(
            "debited", when(is_credit, get_top_account(~is_credit)).otherwise(account)
        )
        .withColumn(
            "credited", when(is_credit, account).otherwise(get_top_account(is_credit))
        )
        .groupBy("transaction_id", "debited", "credited")
        .agg(F.max("amount").alias("amount"), F.max("timing").alias("timing"))
    )


def _compute_pair_surprisals(account_pairs: DataFrame) -> DataFrame:
    """Compute each account pair's co-occurrence surprisal, conditioned on the less frequent account.

    For example, a small depot's account is always paired with the bank account, so the pair is not
    anomalous even though it makes up little of the bank account's activity.
    """
    pair_stats = pair_counts = checkpoint(
        account_pairs.groupBy("debited", "credited").count()
    )
    for side in ("debited", "credited"):
        totals = pair_counts.groupBy(side).agg(F.sum("count").alias(f"{side}_count"))
        pair_stats = lookup(pair_stats, totals, side, null_safe=True)
    surprisal = _bits(col("count"), least("debited_count", "credited_count"))
    return checkpoint(
        pair_stats.select("debited", "credited", surprisal.alias("combination"))
    )


def score_transactions(journal: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return one row per transaction with three surprisal scores and their sum as `anomaly_score`.

    `main_reason` names the highest score. Each score is the maximum over the transaction's lines:

    - combination_score: rarity of the line's account paired with the top account on the opposite side.
    - amount_score: rarity of its sign and order of magnitude for its account.
    - timing_score: rarity of its time of day and posting lag for its source system.

    All accounts missing from the chart of accounts are treated as a single account.
    """
    account_pairs = _build_account_pairs(
        _with_feature_surprisals(_extract_line_features(journal, accounts))
    )
    scores = {reason: col(reason) for reason in ("combination", "amount", "timing")}
    transaction_scores = (
        lookup(
            account_pairs,
            _compute_pair_surprisals(account_pairs),
            ["debited", "credited"],
            null_safe=True,
        )
        .groupBy("transaction_id")
        .agg(*(F.max(score).alias(reason) for reason, score in scores.items()))
    )
    max_score = greatest(*scores.values())
    return transaction_scores.select(
        "transaction_id",
        *(score.alias(f"{reason}_score") for reason, score in scores.items()),
        sum(scores.values()).alias("anomaly_score"),
        coalesce(
            *(when(score == max_score, reason) for reason, score in scores.items())
        ).alias("main_reason"),
    )
