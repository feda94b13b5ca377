"""Queries on the chart of accounts. See `crossfoot.catalog` for the common arguments."""

from pyspark.sql import DataFrame, SparkSession

from crossfoot.chart import changes, faults, hierarchy, renumbering
from crossfoot.migration.balances import summary
from crossfoot.migration.quality import migrated_lines
from crossfoot.schemas import JOURNAL_COLUMNS
from crossfoot.session import resolve_work_dir
from crossfoot.sources.export import Export
from crossfoot.sources.store import Store


def account_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write every version of each account with its validity period (SCD Type 2)."""
    export = Export(spark, data_dir)
    table = Store(spark, resolve_work_dir(spark, work_dir)).table("account_history")
    table.replace(
        changes.build_account_history(export.accounts, export.table("account_changes"))
    )
    return table.read()


def transform_asof_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the account name to each line and validate it, using the chart as of the line's posting time."""
    export = Export(spark, data_dir)
    history = changes.build_account_history(
        export.accounts, export.table("account_changes")
    )
    return changes.transform_as_of(export.journal, history)


def resolve_account_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each retired account number to its current number by following the mapping chain."""
    export = Export(spark, data_dir)
    return renumbering.resolve_mappings(
        export.table("account_mappings"), export.accounts
    )


def remap_journal_accounts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the journal with retired account numbers remapped to the current chart."""
    export = Export(spark, data_dir)
    table = Store(spark, resolve_work_dir(spark, work_dir)).table("remapped_journal")
    lines = export.journal.select(*JOURNAL_COLUMNS)
    table.replace(
        renumbering.remap_accounts(
            lines, export.table("account_mappings"), export.accounts
        )
    )
    return table.read()


def account_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the migrated balances to every level of the reporting hierarchy."""
    export = Export(spark, data_dir)
    return hierarchy.roll_up_balances(
        migrated_lines(export.journal, export.accounts), export.table("account_tree")
    )


def chart_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate account numbers, shared or blank names, and unused accounts in the chart."""
    export = Export(spark, data_dir)
    return faults.audit_chart(export.accounts, export.journal)


def unknown_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the journal's account numbers that are missing from the chart, with suggested corrections."""
    export = Export(spark, data_dir)
    return faults.find_unknown_accounts(export.journal, export.accounts)


def similar_account_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate account names that split one balance across multiple summary rows."""
    export = Export(spark, data_dir)
    return faults.find_similar_names(summary(export.journal, export.accounts))
