"""Queries on the migrated books. See `crossfoot.catalog` for the common arguments."""

from pyspark.sql import DataFrame, SparkSession

from crossfoot.books import flows, periods, restatements, statements, year_end
from crossfoot.defaults import RETAINED_EARNINGS_ACCOUNT, YEAR
from crossfoot.migration.quality import migrated_lines
from crossfoot.session import resolve_work_dir
from crossfoot.sources.csv_files import write_csv
from crossfoot.sources.export import Export
from crossfoot.sources.store import Store


def _load_migrated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    export = Export(spark, data_dir)
    return migrated_lines(export.journal, export.accounts)


def trial_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year's trial balance by account number, with prior-year lines as the opening balance."""
    export = Export(spark, data_dir)
    return statements.compute_trial_balance(export.journal, export.accounts)


def opening_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build next year's balanced opening transaction from the closing balances."""
    export = Export(spark, data_dir)
    return statements.build_opening_transaction(export.journal, export.accounts)


def financial_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the income statement and the balance sheet for every month of the year."""
    export = Export(spark, data_dir)
    return year_end.build_monthly_statements(
        export.journal, export.accounts, export.table("account_types")
    )


def close_year(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    year: int = YEAR,
    retained_earnings: int = RETAINED_EARNINGS_ACCOUNT,
) -> DataFrame:
    """Post the year's net income to retained earnings and write the post-closing trial balance."""
    export = Export(spark, data_dir)
    store = Store(spark, resolve_work_dir(spark, work_dir))
    account_types = export.table("account_types")
    closing_table = store.table("closing_entries")
    balances = year_end.close_books(
        export.journal,
        export.accounts,
        account_types,
        closing_table,
        year,
        retained_earnings,
    )
    return write_csv(balances, f"{store.path}/post_closing_{year}")


def restated_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each account's balance as known at every month end with its restated balance."""
    export = Export(spark, data_dir)
    return restatements.compute_restated_balances(
        export.journal, export.accounts, export.table("journal_corrections")
    )


def account_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the general ledger: each account's migrated lines in order, with the running balance."""
    return statements.build_general_ledger(_load_migrated_lines(spark, data_dir))


def largest_lines_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten largest migrated lines of each account, for sign-off."""
    return statements.get_largest_lines(_load_migrated_lines(spark, data_dir))


def monthly_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's movements and closing balance for every month of the year."""
    return periods.compute_monthly_balances(_load_migrated_lines(spark, data_dir))


def average_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's average, minimum and maximum end-of-day balance per month."""
    return periods.compute_daily_balance_stats(_load_migrated_lines(spark, data_dir))


def open_item_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each account's year-end balance into aging buckets, using FIFO settlement."""
    return periods.age_open_items(_load_migrated_lines(spark, data_dir))


def account_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amount that flows from each credited account to each debited account."""
    return flows.compute_account_flows(Export(spark, data_dir).journal)


def account_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank accounts by centrality in the account flow graph to prioritize verification."""
    return flows.rank_accounts(account_flows(spark, data_dir))
