"""Account behaviour models: usage clustering and year-end turnover forecasting."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_if,
    day,
    expm1,
    greatest,
    last_day,
    lit,
    log10,
    log1p,
    median,
    regr_slope,
    size,
    sort_array,
    stddev_pop,
    struct,
    transform,
    when,
)

from crossfoot.defaults import SEED
from crossfoot.functions.money import total
from crossfoot.operators.lineage import checkpoint
from crossfoot.schemas import TOTAL_TYPE

_FEATURES = ("log_lines", "debit_share", "log_size")
# K-means samples its initial centroids per partition, so the partitioning is fixed for reproducibility.
_LAYOUT_PARTITIONS = 16
# Round features to this many decimals to remove noise from floating-point summation order.
_DECIMALS = 6


def cluster_accounts(
    clean_lines: DataFrame, num_clusters: int = 8, seed: int = SEED
) -> DataFrame:
    """Cluster accounts with k-means on line count, share of debit lines and mean log amount."""
    abs_amount = greatest("debit_amount", "credit_amount")
    account_features = checkpoint(
        clean_lines.filter(abs_amount > 0)
        .groupBy("account_number")
        .agg(
            log10(count("*")).alias("log_lines"),
            (count_if(col("debit_amount") > 0) / count("*")).alias("debit_share"),
            avg(log10(abs_amount) + 2).alias("log_size"),
        )
        .repartition(_LAYOUT_PARTITIONS, "account_number")
        .sortWithinPartitions("account_number")
    )
    feature_stats = account_features.agg(
        *(array(avg(name), stddev_pop(name)) for name in _FEATURES)
    ).first()
    scaled_features = [
        F.round((col(name) - mean) / stddev, _DECIMALS)
        for name, (mean, stddev) in zip(_FEATURES, feature_stats, strict=True)
        if round(stddev or 0, 2 * _DECIMALS)
    ]
    if not scaled_features:
        return account_features.withColumn("cluster", lit(0))
    training_data = account_features.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    model = KMeans(k=num_clusters, seed=seed, tol=0.01, predictionCol="cluster").fit(
        training_data
    )
    return model.transform(training_data).drop("features")


def forecast_december(clean_lines: DataFrame) -> DataFrame:
    """Predict December's turnover for each account that has lines in all eleven earlier months.

    A single account's history is too noisy to estimate a trend, so the median growth rate across
    accounts is used. Each month's average daily turnover is projected to December at that rate, and
    the account's median projection is the prediction. Medians are robust to mistyped amounts.
    """
    month = col("month")
    is_history = col("month") < 12
    log_daily_turnover = when(
        is_history, log1p(col("turnover").cast("double") / col("days"))
    )
    histories = checkpoint(
        clean_lines.groupBy(
            "account_number", last_day("transaction_date").alias("month_end")
        )
        .agg(F.sum(greatest("debit_amount", "credit_amount")).alias("turnover"))
        .withColumns({"month": F.month("month_end"), "days": day("month_end")})
        .groupBy("account_number")
        .agg(
            total("turnover", month == 11).cast(TOTAL_TYPE).alias("november_turnover"),
            total("turnover", month == 12).cast(TOTAL_TYPE).alias("december_turnover"),
            collect_list(
                when(is_history, struct(month, log_daily_turnover.alias("level")))
            ).alias("past"),
            F.round(regr_slope(log_daily_turnover, month), 3).alias("growth"),
        )
        .filter(size("past") == 11)
    )
    # Rounding to three decimals keeps cardinality low, so the exact median needs little memory.
    growth_rate = histories.agg(median("growth")).first()[0] or 0.0
    projections = transform(
        "past", lambda entry: entry["level"] + growth_rate * (12 - entry["month"])
    )
    prediction = greatest(31 * expm1(sort_array(projections)[5]), lit(0.0))
    return histories.withColumn("predicted_turnover", prediction).drop("past", "growth")
