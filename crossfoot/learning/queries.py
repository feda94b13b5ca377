"""Machine learning queries over the ledger. See `crossfoot.catalog` for their common arguments."""

from pyspark.sql import DataFrame, SparkSession

from crossfoot.learning import anomalies, behaviour, risk, suggestions
from crossfoot.migration.quality import migrated_lines
from crossfoot.sources.export import Export


def suggest_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an account for lines with an unknown or missing one, and for held-out recent lines."""
    export = Export(spark, data_dir)
    return suggestions.predict_accounts(export.journal, export.accounts)


def review_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every transaction by the probability that auditors would reject it."""
    export = Export(spark, data_dir)
    return risk.predict_rejection_risk(
        export.journal, export.accounts, export.table("transaction_reviews")
    )


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every transaction by how unusual its accounts, amounts and posting time are."""
    export = Export(spark, data_dir)
    return anomalies.score_transactions(export.journal, export.accounts)


def account_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts by usage pattern so similar accounts can be reviewed together."""
    export = Export(spark, data_dir)
    return behaviour.cluster_accounts(migrated_lines(export.journal, export.accounts))


def account_turnover_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each account's December turnover to detect missing or inflated year-end postings."""
    export = Export(spark, data_dir)
    return behaviour.forecast_december(migrated_lines(export.journal, export.accounts))
