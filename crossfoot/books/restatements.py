"""Point-in-time month-end balances compared with their restated values.

To avoid rebuilding the journal for each month end, each line gets a bitmask of the cutoffs at which it
is included: bits 1 to 12 for the month ends and bit 13 for the current state. The mask depends only on
the line's posting time, except in the few transactions that were ever corrected or unbalanced.
"""

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    call_function,
    col,
    explode,
    getbit,
    greatest,
    least,
    lit,
    month,
    sequence,
    when,
)

from crossfoot.defaults import YEAR
from crossfoot.functions.dates import utc_day
from crossfoot.functions.money import zero_if_null, total
from crossfoot.migration.transform import count_account_copies, in_year, with_day
from crossfoot.operators.joins import lookup, selective_lookup
from crossfoot.operators.lineage import checkpoint
from crossfoot.schemas import BALANCE_TYPE, JOURNAL_COLUMNS, TOTAL_TYPE

_CURRENT_CUTOFF = 13


def compute_restated_balances(
    journal: DataFrame, accounts: DataFrame, corrections: DataFrame, year: int = YEAR
) -> DataFrame:
    """Compute reported and restated balances and their difference, with 12 rows per account in the chart.

    Both balances sum the clean lines dated up to month end. The reported balance uses only lines and
    corrections posted by then (UTC) or with an unknown posting time; the restated balance uses all of them.
    """
    posted_date = utc_day("posted_at")
    first_cutoff = least(
        greatest((F.year(posted_date) - year) * 12 + month(posted_date), lit(1)),
        lit(_CURRENT_CUTOFF),
    )
    originals = journal.select(*JOURNAL_COLUMNS, first_cutoff.alias("known_at"))
    revisions = checkpoint(corrections.distinct().withColumn("known_at", first_cutoff))

    lines = _flag_original_lines(originals, revisions).unionByName(
        _flag_revised_lines(revisions), allowMissingColumns=True
    )
    inclusion_mask = (
        _bitmask_from_cutoff("known_at")
        .bitwiseAND(bitwise_not(zero_if_null("excluded")))
        .alias("counted")
    )
    monthly_totals = (
        with_day(lines)
        .filter(in_year(year))
        .groupBy("account_number", month("day").alias("dated_in"), inclusion_mask)
        .agg(F.sum("amount").alias("amount"))
    )

    def balance_as_of(cutoff: Column) -> Column:
        is_included = (col("dated_in") <= col("month")) & (
            getbit("counted", cutoff) == 1
        )
        return (total("amount", is_included).cast(TOTAL_TYPE) * col("copies")).cast(
            TOTAL_TYPE
        )

    reported = balance_as_of(col("month"))
    restated = balance_as_of(lit(_CURRENT_CUTOFF))
    return (
        count_account_copies(accounts)
        .dropna()
        .join(monthly_totals, "account_number", "left")
        .withColumn("month", explode(sequence(lit(1), lit(12))))
        .groupBy("account_number", "month", "copies")
        .agg(
            reported.alias("reported_balance"),
            restated.alias("restated_balance"),
            (restated - reported).cast(BALANCE_TYPE).alias("restatement"),
        )
        .drop("copies")
    )


def _bitmask_from_cutoff(cutoff_col: str) -> Column:
    return call_function("shiftleft", lit(-1), col(cutoff_col))


def _build_cutoff_bitmask(predicate: Callable[[int], Column]) -> Column:
    return reduce(
        operator.add,
        (
            when(predicate(cutoff), 1 << cutoff).otherwise(0)
            for cutoff in range(1, _CURRENT_CUTOFF + 1)
        ),
    )


def _find_unbalanced_cutoffs(lines: DataFrame, *keys: str) -> DataFrame:
    """Return each group that was ever unbalanced, with an `excluded` bitmask of the affected cutoffs."""
    deltas = (
        lines.groupBy(*keys, "known_at")
        .agg(F.sum("amount").alias("amount"))
        .filter(col("amount") != 0)
    )
    exclusion_mask = _build_cutoff_bitmask(
        lambda cutoff: total("amount", col("known_at") <= cutoff) != 0
    )
    return deltas.groupBy(*keys).agg(exclusion_mask.alias("excluded"))


def _flag_original_lines(lines: DataFrame, revisions: DataFrame) -> DataFrame:
    """Add an `excluded` bitmask of the cutoffs at which a line's transaction is unbalanced or already corrected."""
    exclusions = (
        _find_unbalanced_cutoffs(lines, "transaction_id")
        .union(revisions.select("transaction_id", _bitmask_from_cutoff("known_at")))
        .groupBy("transaction_id")
        .agg(bit_or("excluded").alias("excluded"))
    )
    return selective_lookup(lines, exclusions, "transaction_id", null_safe=True)


def _flag_revised_lines(revisions: DataFrame) -> DataFrame:
    """Add an `excluded` bitmask of the cutoffs at which a revision is unbalanced or superseded, and drop void rows."""
    max_revisions = (
        F.max(when(col("known_at") <= cutoff, col("revision")))
        for cutoff in range(_CURRENT_CUTOFF + 1)
    )
    active_revisions = checkpoint(
        revisions.groupBy("transaction_id").agg(array(*max_revisions).alias("in_force"))
    )
    lines = revisions.filter(~col("is_void"))
    keys = ["transaction_id", "revision"]
    flagged = lookup(
        lookup(lines, active_revisions, "transaction_id"),
        checkpoint(_find_unbalanced_cutoffs(lines, *keys)),
        keys,
    )
    superseded_mask = _build_cutoff_bitmask(
        lambda cutoff: col("in_force")[cutoff] > col("revision")
    )
    return flagged.select(
        *JOURNAL_COLUMNS,
        "known_at",
        zero_if_null("excluded").bitwiseOR(superseded_mask).alias("excluded")
    )
