"""Account type classification for the financial statements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lower, trim, when

from crossfoot.operators.joins import lookup

TYPES = ("asset", "liability", "equity", "income", "expense")
# Account types that contribute to net income.
RESULT_TYPES = ("income", "expense")
UNCLASSIFIED = "unclassified"


def with_account_type(df: DataFrame, account_types: DataFrame) -> DataFrame:
    """Add `account_type` from `account_types`, using `UNCLASSIFIED` for accounts with missing or conflicting types.

    Matching ignores ASCII case and surrounding spaces. Duplicates and values not in `TYPES` are ignored.
    """
    trimmed_type = trim("account_type")
    resolved_types = (
        account_types.filter(trimmed_type.rlike(rf"(?i)^(?:{'|'.join(TYPES)})\z"))
        .groupBy("account_number")
        .agg(
            when(
                F.min(lower(trimmed_type)) == F.max(lower(trimmed_type)),
                F.min(lower(trimmed_type)),
            ).alias("account_type")
        )
    )
    return lookup(df, resolved_types, "account_number").fillna(
        {"account_type": UNCLASSIFIED}
    )
