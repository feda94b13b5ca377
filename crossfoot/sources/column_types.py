"""Type inference for string columns, based on all of their values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, lit, lower, octet_length, some, when

from crossfoot.functions.csv_fields import NULL_VALUES, is_integer
from crossfoot.functions.dates import has_utc_offset, iso_day, parse_utc_timestamp
from crossfoot.schemas import quoted_col

# Requires a decimal point or an exponent, so integers that overflow 64 bits stay strings and lose no precision.
_FRACTIONAL_PATTERN = r"^[+-]?(?=.*[.eE])(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def _candidate_casts(raw_value: Column) -> list[Column]:
    """Return a cast to each candidate type, narrowest first. Each is null where the value is invalid for its type."""
    return [
        when(is_integer(raw_value), raw_value.try_cast("bigint")),
        when(
            raw_value.rlike(_FRACTIONAL_PATTERN) | is_integer(raw_value),
            raw_value.try_cast("double"),
        ),
        when(lower(raw_value).isin("true", "false"), raw_value.try_cast("boolean")),
        when(octet_length(raw_value) == 10, iso_day(raw_value)),
        when(has_utc_offset(raw_value), parse_utc_timestamp(raw_value)),
    ]


def with_inferred_types(
    df: DataFrame,
    column_names: Sequence[str],
    null_values: Sequence[str] = NULL_VALUES,
    when_blank: Mapping[str, str] | None = None,
) -> DataFrame:
    """Cast each named column to the first of bigint, double, boolean, date and timestamp that fits all its values.

    Strings in `null_values` are ignored during inference and become null. A column with no other values gets its type
    from `when_blank`, defaulting to bigint. A column that fits no type is left unchanged. Inference scans `df` once.
    """
    if not column_names:
        return df

    def build_type_checks(name: str) -> Column:
        is_present = ~quoted_col(name).isin(*null_values)
        return array(
            some(is_present),
            *(
                some(is_present & candidate.isNull())
                for candidate in _candidate_casts(quoted_col(name))
            )
        )

    columns = {name: quoted_col(name) for name in df.columns}
    for name, (has_value, *cast_failures) in zip(
        column_names, df.agg(*map(build_type_checks, column_names)).first(), strict=True
    ):
        candidates = _candidate_casts(
            when(~quoted_col(name).isin(*null_values), quoted_col(name))
        )
        narrowest_cast = next(
            (
                candidate
                for candidate, failed in zip(candidates, cast_failures, strict=True)
                if not failed
            ),
            quoted_col(name),
        )
        columns[name] = (
            narrowest_cast
            if has_value
            else lit(None).cast((when_blank or {}).get(name, "bigint"))
        )
    return df.select(*(value.alias(name) for name, value in columns.items()))
