"""Point-in-time (as-of) joins against versioned tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    unix_seconds,
    when,
)

from crossfoot.functions.money import zero_if_null
from crossfoot.operators.joins import lookup
from crossfoot.operators.lineage import checkpoint


def lookup_as_of(
    df: DataFrame, versions: DataFrame, join_key: str, timestamp_col: str
) -> DataFrame:
    """Left join each row to the version of its key with valid_from <= `timestamp_col` < valid_to.

    A null bound is unbounded, and a null timestamp never matches. Versions of a key must not overlap.

    Joining on the key alone would compare every row of a hot key with each of its versions. Instead,
    each key's history is bucketed into a grid with as many equal-width cells as it has versions, and a
    row is compared only with the versions that overlap its cell. This at most doubles the versions table.
    """
    versions = checkpoint(versions)
    grids = _build_time_grids(versions, join_key)
    end_cell = when(isnull("valid_to"), zero_if_null("_last_cell")).otherwise(
        _grid_cell_index("valid_to")
    )
    cells = explode(sequence(_grid_cell_index("valid_from"), end_cell))
    timestamp = col(timestamp_col)
    is_effective = (
        timestamp.isNotNull()
        & (isnull("valid_from") | (col("valid_from") <= timestamp))
        & (isnull("valid_to") | (timestamp < col("valid_to")))
    )
    return lookup(
        lookup(df, grids, join_key).select(
            *df.columns, _grid_cell_index(timestamp_col).alias("_cell")
        ),
        lookup(versions, grids, join_key).select(
            *versions.columns, cells.alias("_cell")
        ),
        [join_key, "_cell"],
        where=is_effective,
    ).drop("_cell")


def _build_time_grids(versions: DataFrame, join_key: str) -> DataFrame:
    """Compute the grid origin, cell width in seconds and last cell index for each key with multiple versions."""
    bounds = unix_seconds("valid_from"), unix_seconds("valid_to")
    min_bound = F.min(least(*bounds))
    max_bound = F.max(greatest(*bounds))
    return checkpoint(
        versions.groupBy(join_key)
        .agg(
            min_bound.alias("_origin"),
            ((max_bound - min_bound + 1) / count("*")).alias("_width"),
            (count("*") - 1).alias("_last_cell"),
        )
        .filter(col("_last_cell") > 0)
    )


def _grid_cell_index(timestamp_col: str) -> Column:
    """Return the timestamp's cell index, clamped to the grid; 0 if the timestamp is null or the key has no grid."""
    raw_index = floor((unix_seconds(timestamp_col) - col("_origin")) / col("_width"))
    return least(greatest(raw_index, lit(0)), "_last_cell")
