"""Audit queries on the journal. See `crossfoot.catalog` for their common arguments."""

from pyspark.sql import DataFrame, SparkSession

from crossfoot.audit import (
    amounts,
    connections,
    duplicates,
    estimates,
    imbalances,
    orphans,
    profile,
    sampling,
)
from crossfoot.migration.balances import filter_by_transactions
from crossfoot.migration.quality import migrated_lines
from crossfoot.operators.lineage import checkpoint
from crossfoot.session import resolve_work_dir
from crossfoot.sources.csv_files import write_csv
from crossfoot.sources.export import Export


def journal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every journal column: nulls, distinct values, skew and string length."""
    return profile.profile_columns(Export(spark, data_dir).journal)


def normalize_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the parsed date and line count for each distinct date string."""
    return profile.profile_date_parsing(Export(spark, data_dir).journal)


def coerce_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover dates that fail strict parsing by trying common formats, preferring month-first."""
    return profile.recover_dates(Export(spark, data_dir).journal)


def transaction_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the export is complete by listing every gap in the transaction ids."""
    return profile.find_id_gaps(Export(spark, data_dir).journal)


def late_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a cut-off test: report posting lag and the amount posted after month end."""
    return profile.compute_posting_lags(Export(spark, data_dir).journal)


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate lines and the excess amount they add."""
    return duplicates.find_duplicate_lines(Export(spark, data_dir).journal)


def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions that may have been entered twice under different ids."""
    return duplicates.find_duplicate_transactions(Export(spark, data_dir).journal)


def reversal_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair transactions that exactly reverse each other."""
    return duplicates.find_reversal_pairs(Export(spark, data_dir).journal)


def imbalance_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each unbalanced transaction by its likely bookkeeping error."""
    return imbalances.diagnose_imbalances(Export(spark, data_dir).journal)


def offsetting_imbalances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair transactions with offsetting imbalances, which suggest a line posted under the wrong id."""
    return imbalances.find_offsetting_pairs(Export(spark, data_dir).journal)


def regroup_orphan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign lines without an id to the transactions they balance, or to new balanced transactions."""
    return orphans.regroup_orphans(Export(spark, data_dir).journal)


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag lines with unusually large amounts for their account."""
    return amounts.find_amount_outliers(Export(spark, data_dir).journal)


def leading_digit_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the leading digits of each source system's amounts with Benford's law."""
    return amounts.compute_leading_digit_distribution(Export(spark, data_dir).journal)


def posting_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules for accounts that are frequently posted together."""
    export = Export(spark, data_dir)
    return connections.mine_association_rules(export.journal, export.accounts)


def linked_transaction_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group transactions with their reversals and adjustments, so they can be migrated or excluded together."""
    return connections.find_connected_components(Export(spark, data_dir).journal)


def approx_transactions_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each account's distinct transaction count, per month and for the year."""
    return estimates.estimate_distinct_transactions(Export(spark, data_dir).journal)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, p90 and p99 of absolute line amounts per account."""
    return estimates.estimate_amount_quantiles(Export(spark, data_dir).journal)


def approx_frequent_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent amounts, such as list prices and default values."""
    return estimates.estimate_frequent_amounts(Export(spark, data_dir).journal)


def sampled_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate from a 1 percent sample whether a full migration would pass the quality gate."""
    export = Export(spark, data_dir)
    return estimates.estimate_quality_gate(export.journal, export.accounts)


def audit_sample(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Sample 1 percent of each month's transactions and write all their lines to CSV for auditors."""
    journal = Export(spark, data_dir).journal
    sampled_transactions = checkpoint(sampling.sample_transactions_by_period(journal))
    write_csv(
        filter_by_transactions(journal, sampled_transactions),
        f"{resolve_work_dir(spark, work_dir)}/audit_sample",
    )
    return sampled_transactions


def monetary_unit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample migrated debit lines for audit in proportion to their amount."""
    export = Export(spark, data_dir)
    return sampling.sample_monetary_units(
        migrated_lines(export.journal, export.accounts)
    )
