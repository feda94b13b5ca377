"""Transform journal lines to the target ledger schema and validate each line."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, when
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from crossfoot.defaults import YEAR
from crossfoot.functions.dates import iso_day, utc_day
from crossfoot.functions.evaluation import evaluate_once
from crossfoot.functions.money import credit, debit
from crossfoot.operators.joins import lookup
from crossfoot.schemas import ACCOUNTS_SCHEMA, JOURNAL_COLUMNS, require_columns

# Despite its name, this is a line-level flag. It does not indicate whether the transaction balances.
VALID_FLAG_COLUMN = "is_valid_transaction"

CLEAN_COLUMNS = (
    "transaction_id",
    "transaction_date",
    "account_number",
    "account_name",
    "debit_amount",
    "credit_amount",
)
TRANSFORMED_COLUMNS = (*CLEAN_COLUMNS, VALID_FLAG_COLUMN)


def with_day(lines: DataFrame) -> DataFrame:
    """Add `day`, the UTC day of transaction_date; null where the text is not strict ISO."""
    raw_date = col("transaction_date")
    match lines.schema["transaction_date"].dataType:
        case DateType() | TimestampNTZType():
            day = raw_date.cast("date")
        case TimestampType():
            day = utc_day(raw_date)
        case _:
            day = evaluate_once(iso_day(raw_date))
    return lines.withColumn("day", day)


def in_year(year: int = YEAR) -> Column:
    """Check whether `day` falls in `year`; false if `day` is null."""
    return F.year("day").eqNullSafe(year)


def distinct_account_numbers(accounts: DataFrame) -> DataFrame:
    """Return the distinct non-null account numbers in the chart of accounts."""
    return accounts.select("account_number").dropna().distinct()


def count_account_copies(accounts: DataFrame) -> DataFrame:
    """Count the chart rows per account number as `copies`, the fan-out of a join on that key."""
    return accounts.groupBy("account_number").agg(count("*").alias("copies"))


def join_chart(lines: DataFrame, chart: DataFrame) -> DataFrame:
    """Left join the chart of accounts on `account_number` and flag matched lines with `is_known`.

    Null join keys never match. Duplicate account numbers in the chart produce one row per match;
    pass the result of `distinct_account_numbers` to get each line exactly once.
    """
    joined = lookup(lines, chart.withColumn("is_known", lit(True)), "account_number")
    return joined.withColumn("is_known", isnotnull("is_known"))


def is_valid(year: int = YEAR) -> Column:
    """Check whether a line is dated in `year` and has a known account. Requires `day` and `is_known`."""
    return in_year(year) & col("is_known")


def enrich_journal(journal: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add `day`, `account_name` and `is_known` to the journal. A line repeats for each matching chart row."""
    require_columns(journal, JOURNAL_COLUMNS, "the journal")
    require_columns(accounts, ACCOUNTS_SCHEMA.names, "the chart")
    return join_chart(with_day(journal), accounts.select(*ACCOUNTS_SCHEMA.names))


def ledger_columns() -> list[Column | str]:
    """Return the expressions that derive `CLEAN_COLUMNS` from an enriched line."""
    return [
        "transaction_id",
        col("day").alias("transaction_date"),
        "account_number",
        "account_name",
        debit().alias("debit_amount"),
        credit().alias("credit_amount"),
    ]


def validity_flag(year: int = YEAR) -> Column:
    """Return the `VALID_FLAG_COLUMN` expression for an enriched line: 1 or 0, never null."""
    return is_valid(year).cast("int").alias(VALID_FLAG_COLUMN)


def transform(journal: DataFrame, accounts: DataFrame, year: int = YEAR) -> DataFrame:
    """Normalise dates, look up account names, split amounts into debit and credit, and add the validity flag.

    A line is valid if it is dated in `year` and its account is in the chart. No line is dropped.
    """
    transformed = enrich_journal(journal, accounts).select(
        *ledger_columns(), validity_flag(year)
    )
    return require_columns(transformed, TRANSFORMED_COLUMNS, "the transformed lines")


def explain_invalid(
    journal: DataFrame, accounts: DataFrame, year: int = YEAR
) -> DataFrame:
    """Return the invalid transformed lines with the raw date string and the validation failure reasons."""
    return explain_invalid_enriched(enrich_journal(journal, accounts), year)


def explain_invalid_enriched(enriched: DataFrame, year: int = YEAR) -> DataFrame:
    """Return the same result as `explain_invalid`, given the output of `enrich_journal`."""
    date_problem = (
        when(isnull("transaction_date"), "missing")
        .when(isnull("day"), "unreadable")
        .when(~in_year(year), "wrong_year")
    )
    account_problem = when(isnull("account_number"), "missing").when(
        ~col("is_known"), "unknown"
    )
    return enriched.filter(~is_valid(year)).select(
        *ledger_columns(),
        col("transaction_date").alias("raw_date"),
        date_problem.alias("date_problem"),
        account_problem.alias("account_problem"),
    )
