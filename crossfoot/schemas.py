"""Schemas and column helpers for the ledger tables."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from crossfoot.errors import SchemaError

# Money is always decimal: binary floats would make 0.10 + 0.20 differ from 0.30, and would make
# sums depend on the order in which partitions finish.
AMOUNT_TYPE = DecimalType(18, 2)
TOTAL_TYPE = DecimalType(28, 2)
BALANCE_TYPE = DecimalType(29, 2)

KEY_TYPE = LongType()
_STRING_TYPE = StringType()
_TIMESTAMP_TYPE = TimestampType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


ACCOUNTS_SCHEMA = _build_schema(account_number=KEY_TYPE, account_name=_STRING_TYPE)

# The journal columns required by the migration itself.
JOURNAL_COLUMNS = ("transaction_id", "transaction_date", "account_number", "amount")

JOURNAL_ENTRIES_SCHEMA = _build_schema(
    transaction_id=KEY_TYPE,
    transaction_date=_STRING_TYPE,
    account_number=KEY_TYPE,
    amount=AMOUNT_TYPE,
    posted_at=_TIMESTAMP_TYPE,
    source_system=_STRING_TYPE,
    related_id=KEY_TYPE,
    memo=_STRING_TYPE,
)
JOURNAL_CSV_SCHEMA = _build_schema(
    file_name=_STRING_TYPE, line_no=LongType(), line_text=_STRING_TYPE
)
JOURNAL_CORRECTIONS_SCHEMA = _build_schema(
    transaction_id=KEY_TYPE,
    revision=IntegerType(),
    line_no=IntegerType(),
    transaction_date=_STRING_TYPE,
    account_number=KEY_TYPE,
    amount=AMOUNT_TYPE,
    is_void=BooleanType(),
    posted_at=_TIMESTAMP_TYPE,
)
TRANSACTION_REVIEWS_SCHEMA = _build_schema(
    review_id=KEY_TYPE,
    transaction_id=KEY_TYPE,
    reviewed_at=_TIMESTAMP_TYPE,
    is_rejected=BooleanType(),
)
ACCOUNT_CHANGES_SCHEMA = _build_schema(
    change_id=KEY_TYPE,
    account_number=KEY_TYPE,
    change_type=_STRING_TYPE,
    account_name=_STRING_TYPE,
    changed_at=_TIMESTAMP_TYPE,
)
ACCOUNT_MAPPINGS_SCHEMA = _build_schema(
    old_number=KEY_TYPE, new_number=KEY_TYPE, mapped_at=_TIMESTAMP_TYPE
)
ACCOUNT_TREE_SCHEMA = _build_schema(account_number=KEY_TYPE, parent_number=KEY_TYPE)
ACCOUNT_TYPES_SCHEMA = _build_schema(account_number=KEY_TYPE, account_type=_STRING_TYPE)

# Schemas of the migration outputs from which the report can be regenerated.
TRANSFORMED_SCHEMA = _build_schema(
    transaction_id=KEY_TYPE,
    transaction_date=DateType(),
    account_number=KEY_TYPE,
    account_name=_STRING_TYPE,
    debit_amount=AMOUNT_TYPE,
    credit_amount=AMOUNT_TYPE,
    is_valid_transaction=IntegerType(),
)
VALIDATION_SCHEMA = _build_schema(
    transaction_id=KEY_TYPE, total_debits=TOTAL_TYPE, total_credits=TOTAL_TYPE
)

EXPORT_SCHEMAS = {
    "accounts": ACCOUNTS_SCHEMA,
    "journal_entries": JOURNAL_ENTRIES_SCHEMA,
    "journal_csv": JOURNAL_CSV_SCHEMA,
    "journal_corrections": JOURNAL_CORRECTIONS_SCHEMA,
    "transaction_reviews": TRANSACTION_REVIEWS_SCHEMA,
    "account_changes": ACCOUNT_CHANGES_SCHEMA,
    "account_mappings": ACCOUNT_MAPPINGS_SCHEMA,
    "account_tree": ACCOUNT_TREE_SCHEMA,
    "account_types": ACCOUNT_TYPES_SCHEMA,
}


def require_columns(
    df: DataFrame, column_names: Iterable[str], source_name: str
) -> DataFrame:
    """Return `df` if it has all required columns; otherwise raise `SchemaError` listing those `source_name` lacks."""
    missing = [name for name in column_names if name not in df.columns]
    if missing:
        raise SchemaError(f"missing from {source_name}: {', '.join(missing)}")
    return df


def quoted_col(name: str) -> Column:
    """Return the column with exactly this name, quoted so that dots and backticks are treated literally."""
    return col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a helper column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name
