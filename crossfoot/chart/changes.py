"""Chart of accounts history, built from the export and change log. Rows with a null account number are ignored."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, max_by, struct, when

from crossfoot.defaults import YEAR
from crossfoot.migration.transform import ledger_columns, validity_flag, with_day
from crossfoot.operators.intervals import lookup_as_of
from crossfoot.operators.ordering import with_next_key
from crossfoot.schemas import JOURNAL_COLUMNS


def deduplicate_accounts(accounts: DataFrame) -> DataFrame:
    """Deduplicate the chart by account number, keeping the minimum non-null name."""
    non_null_accounts = accounts.filter(isnotnull("account_number"))
    return non_null_accounts.groupBy("account_number").agg(
        F.min("account_name").alias("account_name")
    )


def _get_latest_changes(changes: DataFrame, *keys: str) -> DataFrame:
    """Return the latest change per group, breaking timestamp ties by the highest `change_id`."""
    is_closure: Column = col("change_type") == "close"
    change = struct("change_id", "account_name", is_closure.alias("closes"))
    return (
        changes.filter(isnotnull("account_number"))
        .groupBy(*keys)
        .agg(max_by(change, struct("changed_at", "change_id")).alias("change"))
        .select(*keys, "change.*")
    )


def apply_changes(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge the change log into the chart, returning one row per account number with its `last_change_id`.

    Only the latest change per account applies. A close deletes the account; any other change upserts it.
    """
    latest_changes = _get_latest_changes(changes, "account_number").withColumnRenamed(
        "account_name", "new_name"
    )
    current_name = when(isnull("change_id"), col("account_name")).otherwise(
        col("new_name")
    )
    return (
        deduplicate_accounts(accounts)
        .join(latest_changes, "account_number", "full")
        .filter(~col("closes").eqNullSafe(True))
        .select(
            "account_number",
            current_name.alias("account_name"),
            col("change_id").alias("last_change_id"),
        )
    )


def build_account_history(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 account history, with `valid_from` inclusive and `valid_to` exclusive.

    The exported version has a null `valid_from` and the current version has a null `valid_to`. Each change
    expires the active version and, unless it is a close, starts a new one.
    """
    events = deduplicate_accounts(accounts).unionByName(
        _get_latest_changes(changes, "account_number", "changed_at"),
        allowMissingColumns=True,
    )
    return (
        with_next_key(events, ["account_number"], "changed_at", "valid_to")
        .filter(~col("closes").eqNullSafe(True))
        .select(
            "account_number",
            col("changed_at").alias("valid_from"),
            "valid_to",
            "account_name",
        )
    )


def transform_as_of(
    journal: DataFrame, account_history: DataFrame, year: int = YEAR
) -> DataFrame:
    """Transform each line exactly once, joining to the `build_account_history` output as of `posted_at`."""
    lines = with_day(journal.select(*JOURNAL_COLUMNS, "posted_at"))
    return (
        lookup_as_of(
            lines,
            account_history.withColumn("is_known", lit(True)),
            "account_number",
            "posted_at",
        )
        .withColumn("is_known", isnotnull("is_known"))
        .select(*ledger_columns(), validity_flag(year), "posted_at")
    )
