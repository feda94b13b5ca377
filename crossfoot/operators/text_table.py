"""Executor-side rendering of arbitrarily long tables as aligned text."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, lpad, replace, when

_NULL_CELL = "NaN"


@dataclass(frozen=True)
class TextTable:
    """A header line and a DataFrame of formatted rows in a single column named `line`."""

    heading: str
    body: DataFrame


def _format_cell(name: str) -> Column:
    return coalesce(col(name).cast("string"), lit(_NULL_CELL))


def column_width_aggs(
    columns: Iterable[str], where: Column | None = None
) -> list[Column]:
    """Build a maximum cell length aggregate per column, aliased to its name, over the rows matching `where`."""
    lengths = {name: F.length(_format_cell(name)) for name in columns}
    return [
        F.max(length if where is None else when(where, length)).alias(name)
        for name, length in lengths.items()
    ]


def render_table(
    df: DataFrame, max_lengths: Mapping[str, int | None] | None = None
) -> TextTable:
    """Right-align each column to the width of its longest cell or header. Line breaks in cells become spaces.

    Without `max_lengths` (see `column_width_aggs`), `df` is read twice: eagerly for the widths, then for the body.
    """
    max_lengths = max_lengths or df.agg(*column_width_aggs(df.columns)).first().asDict()
    widths = {name: max(len(name), max_lengths[name] or 0) for name in df.columns}
    line = concat_ws(
        " ", *(lpad(_format_cell(name), width, " ") for name, width in widths.items())
    )
    for line_break in "\r\n":
        line = replace(line, lit(line_break), lit(" "))
    header = " ".join(name.rjust(width) for name, width in widths.items())
    return TextTable(header, df.select(line.alias("line")))
