"""Standalone queries for each migration output. See `crossfoot.catalog` for their common arguments."""

from pyspark.sql import DataFrame, SparkSession

from crossfoot.defaults import THRESHOLD_PCT
from crossfoot.migration import balances, controls, corrections, quality
from crossfoot.migration.report import REPORT_SCHEMA, gate_and_report, read_report
from crossfoot.migration.transform import explain_invalid, transform
from crossfoot.operators.concurrency import run_concurrently
from crossfoot.operators.lineage import checkpoint
from crossfoot.session import resolve_work_dir
from crossfoot.sources.csv_files import write_csv
from crossfoot.sources.deliveries import get_accepted_lines
from crossfoot.sources.export import Export
from crossfoot.sources.folders import choose_text_compression


def _write_lines(export: Export, lines: DataFrame, path: str) -> DataFrame:
    return write_csv(
        lines,
        path,
        compression=choose_text_compression(export.spark, export.journal.count()),
    )


def transform_journal(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write every line with its normalised date, account name, debit, credit and validity flag."""
    export = Export(spark, data_dir)
    transformed = transform(export.journal, export.accounts)
    return _write_lines(
        export, transformed, f"{resolve_work_dir(spark, work_dir)}/transformed"
    )


def invalid_lines(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the lines that fail validation, with the failure reasons and the raw date string."""
    export = Export(spark, data_dir)
    invalid = explain_invalid(export.journal, export.accounts)
    return _write_lines(export, invalid, f"{resolve_work_dir(spark, work_dir)}/invalid")


def unbalanced_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every transaction whose debits differ from its credits."""
    return balances.unbalanced(Export(spark, data_dir).journal)


def validate_balances(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the validation list: the ten unbalanced transactions with the lowest ids."""
    validation = balances.build_validation_list(
        unbalanced_transactions(spark, data_dir)
    )
    return write_csv(validation, f"{resolve_work_dir(spark, work_dir)}/validation")


def transaction_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a header for each transaction: dates, totals, balance and invalid lines."""
    export = Export(spark, data_dir)
    return balances.build_transaction_headers(export.journal, export.accounts)


def account_summary(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the final balance per account name, from the valid lines of balanced transactions."""
    export = Export(spark, data_dir)
    return write_csv(
        balances.summary(export.journal, export.accounts),
        f"{resolve_work_dir(spark, work_dir)}/summary",
    )


def account_summary_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the account summary for every year in the journal."""
    export = Export(spark, data_dir)
    return balances.summarize_by_year(export.journal, export.accounts)


def clean_lines(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the migrated ledger: the valid lines, excluding all unbalanced transactions."""
    export = Export(spark, data_dir)
    migrated = quality.migrated_lines(export.journal, export.accounts)
    return _write_lines(export, migrated, f"{resolve_work_dir(spark, work_dir)}/clean")


def exclude_listed_transactions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the validation list and return the valid lines, excluding only the transactions on that list."""
    export = Export(spark, data_dir)
    validation = validate_balances(spark, data_dir, work_dir)
    return quality.clean(transform(export.journal, export.accounts), validation)


def quality_gate(
    spark: SparkSession, data_dir: str, threshold_pct: float = THRESHOLD_PCT
) -> DataFrame:
    """Compute the percentage of invalid lines and whether the migration passes the quality gate."""
    export = Export(spark, data_dir)
    return quality.compute_journal_gate_metrics(
        export.journal, export.accounts, threshold_pct=threshold_pct
    )


def migration_report(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    threshold_pct: float = THRESHOLD_PCT,
) -> DataFrame:
    """Write the transformed lines, evaluate the quality gate on them, then write the text report.

    Return an empty DataFrame if no report is written.
    """
    output_dir = resolve_work_dir(spark, work_dir)

    def validate() -> tuple[DataFrame, DataFrame]:
        checkpointed = checkpoint(unbalanced_transactions(spark, data_dir))
        return checkpointed, write_csv(
            balances.build_validation_list(checkpointed), f"{output_dir}/validation"
        )

    transformed, (unbalanced, validation) = run_concurrently(
        spark, lambda: transform_journal(spark, data_dir, output_dir), validate
    )
    if not gate_and_report(
        transformed, unbalanced, validation, f"{output_dir}/report", threshold_pct
    ).has_report:
        return spark.createDataFrame([], REPORT_SCHEMA)
    return read_report(spark, f"{output_dir}/report")


def quality_by_source_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the quality gate metrics by source system and posting month, with subtotals."""
    export = Export(spark, data_dir)
    return quality.compute_gate_breakdown(export.journal, export.accounts)


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile line counts and amounts per account as either migrated or excluded, by exclusion reason."""
    export = Export(spark, data_dir)
    return controls.control_totals(export.journal, export.accounts)


def partly_valid_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List partially valid balanced transactions, which explain why final balances do not sum to zero."""
    export = Export(spark, data_dir)
    return controls.find_partially_valid_transactions(export.journal, export.accounts)


def suspense_postings(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the suspense postings needed to migrate all valid lines while keeping the ledger balanced."""
    export = Export(spark, data_dir)
    suspense = controls.build_suspense_lines(export.journal, export.accounts)
    return write_csv(suspense, f"{resolve_work_dir(spark, work_dir)}/suspense")


def reconcile_redelivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the delivery against the journal to find new or changed transactions."""
    export = Export(spark, data_dir)
    return corrections.reconcile(
        export.journal, get_accepted_lines(export.table("journal_csv"))
    )


def cutover_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lines to insert or delete to apply the corrections to an already migrated ledger."""
    export = Export(spark, data_dir)
    return corrections.compute_migration_delta(
        export.journal, export.accounts, export.table("journal_corrections")
    )
