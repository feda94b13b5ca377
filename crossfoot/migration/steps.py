"""Standalone queries for each migration rule, for tracing a value back to the step that produced it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, greatest, when

from crossfoot.functions.dates import format_year
from crossfoot.functions.money import credit, debit, percentage, signed_amount
from crossfoot.migration import balances, quality, transform
from crossfoot.migration.queries import quality_gate
from crossfoot.migration.report import format_metric_lines, read_report, write_sections
from crossfoot.operators.lineage import checkpoint
from crossfoot.operators.text_table import render_table
from crossfoot.schemas import BALANCE_TYPE, JOURNAL_COLUMNS
from crossfoot.session import resolve_work_dir
from crossfoot.sources.export import Export

SIDE_TOTALS_BY_ACCOUNT_SQL = """
WITH sides AS (
    SELECT account_number, greatest(amount, 0) AS debit, greatest(-amount, 0) AS credit FROM {journal}
)
SELECT account_number, sum(debit) AS total_debits, sum(credit) AS total_credits
FROM sides
GROUP BY account_number
"""


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return Export(spark, data_dir).journal.select(*JOURNAL_COLUMNS)


def _annotated(spark: SparkSession, data_dir: str) -> DataFrame:
    return transform.enrich_journal(
        _lines(spark, data_dir), Export(spark, data_dir).accounts
    )


def _transformed(spark: SparkSession, data_dir: str) -> DataFrame:
    return transform.transform(
        _lines(spark, data_dir), Export(spark, data_dir).accounts
    )


def account_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the journal to the chart of accounts; unmatched lines have a null account name."""
    return transform.join_chart(
        _lines(spark, data_dir), Export(spark, data_dir).accounts
    ).drop("is_known")


def line_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's identifying columns in the target ledger: transaction id, date, account number and name."""
    return _transformed(spark, data_dir).drop(
        "debit_amount", "credit_amount", transform.VALID_FLAG_COLUMN
    )


def debit_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line with its debit amount."""
    return _lines(spark, data_dir).withColumn("debit_amount", debit())


def credit_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line with its credit amount."""
    return _lines(spark, data_dir).withColumn("credit_amount", credit())


def line_magnitudes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line with the absolute value of its amount."""
    return _lines(spark, data_dir).withColumn("magnitude", F.abs("amount"))


def posting_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each line as a debit or a credit; null and zero amounts are labelled "neither"."""
    side = (
        when(col("amount") > 0, "debit")
        .when(col("amount") < 0, "credit")
        .otherwise("neither")
    )
    return _lines(spark, data_dir).withColumn("side", side)


def line_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line with the year of its transaction date."""
    return (
        transform.with_day(_lines(spark, data_dir))
        .withColumn("year_text", format_year("day"))
        .drop("day")
    )


def in_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each line is dated in the migration year."""
    return (
        transform.with_day(_lines(spark, data_dir))
        .withColumn("in_year", transform.in_year())
        .drop("day")
    )


def known_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each line's account exists in the chart of accounts."""
    account_numbers = transform.distinct_account_numbers(
        Export(spark, data_dir).accounts
    )
    return transform.join_chart(_lines(spark, data_dir), account_numbers)


def validity_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw lines with the validity flag that the transformation assigns."""
    return _annotated(spark, data_dir).select(
        *JOURNAL_COLUMNS, transform.validity_flag()
    )


def valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transformed lines flagged as valid, whether or not their transaction balances."""
    return quality.filter_by_validity(_transformed(spark, data_dir), valid=True)


def valid_ledger_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid lines in the target ledger schema, before any transactions are excluded."""
    return valid_lines(spark, data_dir).drop(transform.VALID_FLAG_COLUMN)


def balanced_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals of the transactions whose debits equal their credits."""
    totals = balances.aggregate_transactions(_lines(spark, data_dir))
    return totals.filter(col("difference") == 0).select(*balances.VALIDATION_COLUMNS)


def unbalanced_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals of all unbalanced transactions, from which the validation list is built."""
    return balances.unbalanced(_lines(spark, data_dir)).select(
        *balances.VALIDATION_COLUMNS
    )


def validation_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation list without writing it."""
    return balances.build_validation_list(unbalanced_totals(spark, data_dir))


def imbalance_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transaction's imbalance, as an amount and as a percentage of the larger of debits and credits."""
    larger_total = greatest("total_debits", "total_credits").cast("double")
    return balances.aggregate_transactions(_lines(spark, data_dir)).select(
        "transaction_id",
        "difference",
        percentage("difference", larger_total).alias("difference_pct"),
        (col("difference") == 0).alias("is_balanced"),
    )


def balanced_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all lines, valid or invalid, of the transactions included in the account summary."""
    return balances.balanced_lines(
        _lines(spark, data_dir), Export(spark, data_dir).accounts
    )


def exclude_unbalanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exclude unbalanced transactions from the transformed lines, without filtering on validity."""
    unbalanced = balances.get_unbalanced_differences(_lines(spark, data_dir))
    return balances.exclude_transactions(_transformed(spark, data_dir), unbalanced)


def raw_account_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum debits and credits per account number in the raw journal, using a SQL query with a CTE."""
    return spark.sql(SIDE_TOTALS_BY_ACCOUNT_SQL, journal=_lines(spark, data_dir))


def account_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the balance per account name from all valid lines, including those of unbalanced transactions."""
    balance = F.sum(signed_amount()).cast(BALANCE_TYPE).alias("balance")
    return valid_lines(spark, data_dir).groupBy("account_name").agg(balance)


def record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total, invalid and clean line counts."""
    return quality_gate(spark, data_dir).drop("invalid_pct", "passed")


def invalid_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute only the percentage of invalid lines, which does not require a balance check."""
    invalid_pct = percentage(count_if(~transform.is_valid()), count("*"))
    return _annotated(spark, data_dir).agg(invalid_pct.alias("invalid_pct"))


def report_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the gate metrics as report lines, even if the gate fails."""
    metrics = quality_gate(spark, data_dir).filter(col("total_records") > 0)
    return metrics.select(explode(array(*format_metric_lines())).alias("line"))


def summary_as_text(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the account summary as a fixed-width text table, with the header in section 1 and rows in section 2."""
    export = Export(spark, data_dir)
    path = f"{resolve_work_dir(spark, work_dir)}/summary_text"
    table = render_table(checkpoint(balances.summary(export.journal, export.accounts)))
    write_sections(spark, [table.heading, table.body], path)
    return read_report(spark, path)
