"""Queries on deliveries and stored tables. See `crossfoot.catalog` for their common arguments."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from crossfoot.schemas import JOURNAL_COLUMNS
from crossfoot.session import resolve_work_dir
from crossfoot.sources import deliveries, inspection
from crossfoot.sources.csv_files import write_csv
from crossfoot.sources.export import Export
from crossfoot.sources.store import Store

# Keeping debits and credits distinct in `large` forces a separate shuffle for the semi join, which
# adaptive query execution needs in order to split a skewed transaction across tasks.
LARGE_TRANSACTIONS_SQL = """
WITH large AS (
    SELECT DISTINCT transaction_id, amount > 0 AS is_debit
    FROM journal_entries
    WHERE amount >= :min_amount OR amount <= -:min_amount
)
SELECT transaction_id, transaction_date, account_number, amount, account_name
FROM journal_entries
LEFT SEMI JOIN large USING (transaction_id)
LEFT JOIN accounts USING (account_number)
"""


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each delivered file for the required columns and detect duplicate files."""
    return inspection.check_files(Export(spark, data_dir).table("journal_csv"))


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each delivered file to detect schema drift between files."""
    return inspection.infer_types(Export(spark, data_dir).table("journal_csv"))


def load_rejects(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Quarantine the delivery's invalid records with their source location and rejection reason."""
    lines = Export(spark, data_dir).table("journal_csv")
    quarantine = Store(spark, resolve_work_dir(spark, work_dir)).table(
        "rejected_records"
    )
    quarantine.replace(
        deliveries.rejected(
            deliveries.parse_journal(lines, deliveries.parse_file_headers(lines))
        )
    )
    return quarantine.read()


def journal_as_csv(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the full journal, including memos, as CSV with a header. The output round-trips losslessly."""
    return write_csv(
        Export(spark, data_dir).journal, f"{resolve_work_dir(spark, work_dir)}/journal"
    )


def store_journal(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Create or replace the stored journal from the export."""
    journal = Store(spark, resolve_work_dir(spark, work_dir)).journal
    journal.replace(Export(spark, data_dir).journal.select(*JOURNAL_COLUMNS))
    return journal.lines()


def table_append(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store the journal, then append the delivery's accepted records without rewriting existing rows."""
    export = Export(spark, data_dir)
    journal = Store(spark, resolve_work_dir(spark, work_dir)).journal
    journal.replace(export.journal.select(*JOURNAL_COLUMNS))
    journal.append(deliveries.get_accepted_lines(export.table("journal_csv")))
    return journal.lines()


def sql_query(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    min_amount: Decimal = Decimal("10000.00"),
) -> DataFrame:
    """Store the ledger, then use SQL to select all lines of transactions with any absolute amount >= `min_amount`."""
    export = Export(spark, data_dir)
    store = Store(spark, resolve_work_dir(spark, work_dir))
    store.accounts.replace(export.accounts)
    store.journal.replace(export.journal.select(*JOURNAL_COLUMNS))
    return store.sql(LARGE_TRANSACTIONS_SQL, min_amount=min_amount)
