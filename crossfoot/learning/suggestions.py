"""Suggest an account for a journal line from its memo, source system and amount.

The model is a decision list (Yarowsky 1994). A line's features range from its full memo to single
words and the magnitude of its amount. Each feature predicts the account it most often co-occurs
with, and the highest-confidence rule is applied. The model is a DataFrame, so neither the
vocabulary nor the set of accounts has to fit on one machine.
"""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    floor,
    lit,
    log10,
    lower,
    regexp_replace,
    signum,
    split,
    struct,
    transform,
    trim,
    xxhash64,
    zip_with,
)

from crossfoot.migration.transform import distinct_account_numbers, join_chart
from crossfoot.operators.joins import lookup
from crossfoot.operators.lineage import checkpoint

TRAIN_BEFORE = datetime.datetime(2024, 11, 1, tzinfo=datetime.UTC)

# Pseudocount of negative examples per feature, so a single observation cannot outrank a well-supported rule.
_SMOOTHING = 1.0


def _line_profile() -> Column:
    """Build a struct of a line's model inputs. Digits are stripped from the memo because they are document numbers."""
    normalized_memo = trim(regexp_replace(lower("memo"), r"[^\p{L}\p{M}]+", " "))
    return struct(
        coalesce(normalized_memo, lit("")).alias("memo"),
        coalesce(lower(trim("source_system")), lit("")).alias("source"),
        signum("amount").cast("int").alias("side"),
        floor(log10(F.abs("amount"))).alias("size"),
    )


def _explode_features(profiles: DataFrame) -> DataFrame:
    """Explode each `profile` into one row per hashed feature (`clue`). The first is a fallback shared by all lines."""
    memo, source, side, size = (
        col("profile")[name] for name in ("memo", "source", "side", "size")
    )
    words = split(memo, " ")
    feature_crosses = [
        (),
        (source, side, size),
        (memo,),
        (memo, side),
        (memo, source, side),
    ]
    features = concat(
        array(
            *(
                xxhash64(lit(index), *columns)
                for index, columns in enumerate(feature_crosses)
            )
        ),
        transform(words, lambda word: xxhash64(word, side)),
        zip_with(
            words,
            F.slice(words, 2, F.size(words)),
            lambda word, next_word: xxhash64(word, next_word, side),
        ),
    )
    return profiles.withColumn("clue", explode(array_distinct(features)))


def learn_feature_rules(lines: DataFrame) -> DataFrame:
    """Learn each feature's (`clue`) confidence and predicted account (`advice`) from correctly coded lines."""
    profile_counts = lines.groupBy(
        _line_profile().alias("profile"), "account_number"
    ).count()
    top_account = F.max(struct("lines", "account_number"))
    rule = struct(
        (top_account["lines"] / (F.sum("lines") + _SMOOTHING)).alias("reliability"),
        top_account["account_number"].alias("account_number"),
    )
    return (
        _explode_features(profile_counts)
        .groupBy("clue", "account_number")
        .agg(F.sum("count").alias("lines"))
        .groupBy("clue")
        .agg(rule.alias("advice"))
    )


def with_suggestion(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Add `suggested_number` using the rules from `learn_feature_rules`. It is null only if `rules` is empty."""
    profiled_lines = checkpoint(lines.withColumn("profile", _line_profile()))
    features = _explode_features(
        profiled_lines.select("profile")
        .distinct()
        .withColumn("key", xxhash64("profile"))
    )
    predictions = (
        lookup(features.drop("profile"), checkpoint(rules), "clue", "inner")
        .groupBy("key")
        .agg(F.max("advice")["account_number"].alias("suggested_number"))
    )
    keyed_lines = profiled_lines.withColumn("key", xxhash64("profile"))
    return lookup(keyed_lines, checkpoint(predictions), "key").drop("profile", "key")


def predict_accounts(
    journal: DataFrame,
    accounts: DataFrame,
    train_before: datetime.datetime = TRAIN_BEFORE,
) -> DataFrame:
    """Train on lines with a known account posted before `train_before`, and predict accounts for the rest.

    Output lines with `is_known` true form a holdout set for measuring accuracy.
    """
    lines = join_chart(journal, distinct_account_numbers(accounts))
    is_training = (col("is_known") & (col("posted_at") < lit(train_before))).eqNullSafe(
        True
    )
    inference_lines = lines.filter(~is_training).select(
        "transaction_id",
        "account_number",
        "amount",
        "source_system",
        "memo",
        "is_known",
    )
    return with_suggestion(
        inference_lines, learn_feature_rules(lines.filter(is_training))
    )
