"""Column expressions for signed amounts, debits, credits and exact sums."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, negate, try_divide, when


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def debit(amount: Column | str = "amount") -> Column:
    """Return the amount if it is positive, otherwise 0."""
    return greatest(amount, lit(0))


def credit(amount: Column | str = "amount") -> Column:
    """Return the amount's absolute value if it is negative, otherwise 0."""
    return greatest(negate(amount), lit(0))


def signed_amount() -> Column:
    """Reconstruct the signed amount from debit_amount and credit_amount, preserving its original type."""
    return when(col("debit_amount") > 0, col("debit_amount")).otherwise(
        negate("credit_amount")
    )


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum `value` over a group's rows that match `where`. Return 0 if there are no non-null values."""
    value = col(value) if isinstance(value, str) else value
    return zero_if_null(F.sum(value if where is None else when(where, value)))


def debit_credit_totals(where: Column | None = None) -> list[Column]:
    """Aggregate a group's signed amounts into total_debits and total_credits."""
    return [
        total(debit(), where).alias("total_debits"),
        total(credit(), where).alias("total_credits"),
    ]


def percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator` as an unrounded percentage of `denominator`, or null if `denominator` is 0."""
    return try_divide(numerator, denominator) * 100.0
