"""Strict field parsing for a single CSV line.

Spark's CSV reader repairs broken quoting and turns malformed numbers into nulls. In a ledger a
null amount is a valid zero, so corrupt records must be detected explicitly.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    substring,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import DataType, DecimalType, StringType

# An RFC 4180 field. Possessive quantifiers keep matching linear and avoid stack overflows.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD = rf"^{_FIELD}(?:,{_FIELD})*+\z"
_UNFINISHED_RECORD = rf'^(?:{_FIELD},)*+"(?:[^"]++|"")*+\z'

# Strings that source systems use to represent null.
NULL_VALUES = ("", "NA", "N/A", "NULL", "null", "NaN")


def has_unpaired_quote(line: Column) -> Column:
    """Check for an odd number of quotes, which may mark the start or end of a multiline field."""
    return (octet_length(line) - octet_length(replace(line, lit('"')))) % 2 == 1


def ends_inside_field(line: Column) -> Column:
    """Check whether the line is a valid record prefix that ends inside a quoted field."""
    return line.rlike(_UNFINISHED_RECORD)


def split_record(line: Column) -> Column:
    """Split the line into unquoted fields. Return null if the quoting is malformed."""
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"))
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_RECORD), transform(quoted_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    content = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        field
    )


def is_integer(field: Column) -> Column:
    """Check whether the field is an optionally signed ASCII integer that fits in 64 bits."""
    return field.rlike(r"^[+-]?\d++\z") & field.try_cast("bigint").isNotNull()


def is_number(field: Column) -> Column:
    """Check whether the field is an ASCII number with an optional sign and fractional part."""
    return field.rlike(r"^[+-]?\d++(?:\.\d++)?\z")


def parse_key(field: Column, key_type: DataType) -> Column:
    """Parse an ID or account number. Return null if it is malformed or out of range.

    A trailing `.0` is allowed because spreadsheets export integers that way. String keys are
    returned unchanged.
    """
    if isinstance(key_type, StringType):
        return field
    return when(
        field.rlike(r"^[+-]?\d++(?:\.0)?\z"),
        substring_index(field, ".", 1).try_cast(key_type),
    )


def parse_amount(field: Column, amount_type: DecimalType) -> Column:
    """Parse an amount, rounding half away from zero. Return null if it is malformed or overflows."""
    return when(is_number(field), field.try_cast(amount_type))
