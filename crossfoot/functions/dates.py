"""Derive business dates from strings and timestamps, independently of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    date_format,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_replace,
    substring,
    trim,
    unix_seconds,
    when,
)

# Period assigned to lines without a parseable date.
UNDATED = "undated"

_DATE = r"(?!0000)\d{4}-(?:0[1-9]|1[0-2])-[0-3]\d"
_CLOCK = r"(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d+)?)?"
_ZONE = r"(?:Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))"
_ISO = rf"^{_DATE}(?:[ T]{_CLOCK}{_ZONE}?)?\z"

# Numeric date formats for lenient parsing, in priority order: month-first before day-first.
_Y = r"(?<y>(?!0000)\d{4})"
_M = r"(?<m>\d\d?)"
_D = r"(?<d>\d\d?)"
_NUMERIC_FORMATS = {
    "yyyy-M-d": f"{_Y}-{_M}-{_D}",
    "yyyy/M/d": f"{_Y}/{_M}/{_D}",
    "M/d/yyyy": f"{_M}/{_D}/{_Y}",
    "d/M/yyyy": f"{_D}/{_M}/{_Y}",
    "d.M.yyyy": rf"{_D}\.{_M}\.{_Y}",
    "yyyyMMdd": rf"{_Y}(?<m>\d\d)(?<d>\d\d)",
}
_MONTH_NAMES = [
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
]


def iso_day(text: Column) -> Column:
    """Parse a strict ISO string into a UTC date. Return null for any other input.

    The accepted format is exactly `yyyy-MM-dd`, optionally followed by a space or `T`, then
    `HH:mm[:ss[.digits]]` and optionally `Z` or an offset of at most 18 hours.
    """
    has_offset = (octet_length(text) > 16) & substring(text, -6, 1).isin("+", "-")
    # Spark only parses an offset after seconds. Seconds cannot change the date, so use a placeholder.
    timestamp = concat(
        substring(text, 1, 16), lit(":00"), substring(text, -6, 6)
    ).try_cast("timestamp")
    date = when(has_offset, utc_day(timestamp)).otherwise(text.try_cast("date"))
    # The casts alone would also accept "2024", "2024-3-5", padding and trailing text.
    return when(text.rlike(_ISO), date)


def has_utc_offset(text: Column) -> Column:
    """Check whether the string is a strict ISO timestamp with `Z` or an offset."""
    return text.rlike(rf"^{_DATE}[ T]{_CLOCK}{_ZONE}\z")


def parse_utc_timestamp(text: Column) -> Column:
    """Parse a strict ISO timestamp, assuming UTC if it has no offset. Return null for any other input."""
    zoned_text = when(has_utc_offset(text), text).otherwise(concat(text, lit("Z")))
    return when(
        has_utc_offset(zoned_text),
        regexp_replace(zoned_text, "^(.{16})(?=[Z+-])", "$1:00").try_cast("timestamp"),
    )


def parse_date_candidates(text: Column) -> dict[str, Column]:
    """Parse the trimmed string with each supported format. Return the dates by format, in priority order."""
    text = trim(text)

    def parse_with_pattern(pattern: str, replacement: Column) -> Column:
        anchored = rf"^{pattern}\z"
        return when(
            text.rlike(anchored),
            regexp_replace(text, anchored, replacement).try_cast("date"),
        )

    month = array_position(lit(_MONTH_NAMES), lower(substring(text, -8, 3)))
    return {
        "iso": iso_day(text),
        **{
            fmt: parse_with_pattern(pattern, lit("${y}-${m}-${d}"))
            for fmt, pattern in _NUMERIC_FORMATS.items()
        },
        "d-MMM-yyyy": parse_with_pattern(
            f"{_D}-[A-Za-z]{{3}}-{_Y}", format_string("${y}-%d-${d}", month)
        ),
    }


def lenient_day(text: Column) -> Column:
    """Parse a date with the first supported format that fits the whole string. Return null if none does."""
    return coalesce(*parse_date_candidates(text).values())


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return floor(pmod(unix_seconds(timestamp), lit(86_400)) / 3_600)


def format_year(date: Column | str) -> Column:
    """Format a date as `yyyy`."""
    return date_format(date, "yyyy")


def format_month(date: Column | str) -> Column:
    """Format a date as `yyyy-MM`."""
    return date_format(date, "yyyy-MM")


def period(date: Column | str) -> Column:
    """Return a date's accounting period (`yyyy-MM`), or `UNDATED` if the date is null."""
    return coalesce(format_month(date), lit(UNDATED))
