"""Which lines are migrated, and the gate that stops a migration with too many invalid ones."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, get, grouping_id, lit, trunc

from crossfoot.defaults import THRESHOLD_PCT, YEAR
from crossfoot.errors import QualityGateError
from crossfoot.functions.dates import format_month, utc_day
from crossfoot.functions.money import percentage, total
from crossfoot.migration.balances import (
    get_unbalanced_differences,
    with_listed_flag,
    exclude_transactions,
)
from crossfoot.migration.transform import (
    VALID_FLAG_COLUMN,
    enrich_journal,
    count_account_copies,
    in_year,
    is_valid,
    transform,
    join_chart,
    with_day,
)
from crossfoot.schemas import require_columns

# By grouping id: which of source and month a row of the breakdown is grouped by.
_GROUPING_LEVELS = ["source_month", "source", "month", "total"]


def _check_columns(transformed: DataFrame, listed: DataFrame) -> None:
    require_columns(
        transformed, (VALID_FLAG_COLUMN, "transaction_id"), "the transformed lines"
    )
    require_columns(listed, ("transaction_id",), "the list of unbalanced transactions")


def filter_by_validity(transformed: DataFrame, *, valid: bool) -> DataFrame:
    """The transformed lines that are flagged valid, or those that are flagged invalid."""
    return transformed.filter(col(VALID_FLAG_COLUMN) == int(valid))


def clean(
    transformed: DataFrame, listed: DataFrame, *, store_candidates: bool = False
) -> DataFrame:
    """The valid lines outside the listed transactions, without the flag. `store_candidates` is as in `lookup_rare`."""
    _check_columns(transformed, listed)
    return exclude_transactions(
        filter_by_validity(transformed, valid=True).drop(VALID_FLAG_COLUMN),
        listed,
        store_candidates=store_candidates,
    )


def migrated_lines(
    journal: DataFrame, accounts: DataFrame, year: int = YEAR
) -> DataFrame:
    """The migrated ledger: the valid lines of all transactions that balance in the raw journal."""
    # Excluding first means that, if lines have to be shuffled, they are still narrow.
    balanced = exclude_transactions(journal, get_unbalanced_differences(journal))
    return filter_by_validity(transform(balanced, accounts, year), valid=True).drop(
        VALID_FLAG_COLUMN
    )


def with_gate_result(
    counts: DataFrame, threshold_pct: float = THRESHOLD_PCT
) -> DataFrame:
    """Add `invalid_pct` and `passed` to total_records and invalid_records.

    Only a share strictly above the threshold fails. No lines at all pass, with a null share.
    """
    shares = counts.withColumn(
        "invalid_pct", percentage("invalid_records", "total_records")
    )
    return shares.withColumn(
        "passed", coalesce(col("invalid_pct") <= threshold_pct, lit(True))
    )


def with_clean_flag(transformed: DataFrame, listed: DataFrame) -> DataFrame:
    """Add `is_clean`, which tells whether `clean` would keep the line."""
    _check_columns(transformed, listed)
    is_clean = (col(VALID_FLAG_COLUMN) == 1) & ~col("is_listed")
    return (
        with_listed_flag(transformed, listed)
        .withColumn("is_clean", is_clean)
        .drop("is_listed")
    )


def line_count_aggs() -> list[Column]:
    """The gate's counts, as aggregates over lines `with_clean`."""
    return [
        F.count("*").alias("total_records"),
        count_if(col(VALID_FLAG_COLUMN) == 0).alias("invalid_records"),
        count_if("is_clean").alias("valid_records"),
    ]


def gate_figures(
    transformed: DataFrame, listed: DataFrame, threshold_pct: float = THRESHOLD_PCT
) -> DataFrame:
    """One row: all, invalid and clean (`valid_records`) lines, the invalid share and the verdict.

    Valid lines of listed transactions are neither invalid nor clean, so imbalance never fails the gate.
    """
    return with_gate_result(
        with_clean_flag(transformed, listed).agg(*line_count_aggs()), threshold_pct
    )


def with_copies(journal: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each line once, with `day`, `is_known` and the `copies` of it that the transformation would make."""
    return join_chart(with_day(journal), count_account_copies(accounts)).withColumn(
        "copies", coalesce("copies", lit(1))
    )


def transaction_stats_aggs(year: int = YEAR) -> list[Column]:
    """What the gate needs to know of a transaction, as aggregates over its lines `with_copies`."""
    return [
        F.sum("copies").alias("records"),
        total("copies", ~is_valid(year)).alias("invalid"),
        (total("amount") == 0).alias("is_balanced"),
    ]


def transaction_count_aggs() -> list[Column]:
    """The gate's counts, as aggregates over `transaction_tallies`."""
    return [
        total("records").alias("total_records"),
        total("invalid").alias("invalid_records"),
        total(col("records") - col("invalid"), col("is_balanced")).alias(
            "valid_records"
        ),
    ]


def compute_journal_gate_metrics(
    journal: DataFrame,
    accounts: DataFrame,
    year: int = YEAR,
    threshold_pct: float = THRESHOLD_PCT,
) -> DataFrame:
    """The `gate_figures` that a migration of the journal would get, from one scan of it."""
    transactions = (
        with_copies(journal, accounts)
        .groupBy("transaction_id")
        .agg(*transaction_stats_aggs(year))
    )
    return with_gate_result(transactions.agg(*transaction_count_aggs()), threshold_pct)


@dataclass(frozen=True)
class Gate:
    """The measured `gate_figures` of a migration."""

    total_records: int
    invalid_records: int
    valid_records: int
    invalid_pct: float | None
    passed: bool
    threshold_pct: float

    @classmethod
    def measure(
        cls,
        transformed: DataFrame,
        listed: DataFrame,
        threshold_pct: float = THRESHOLD_PCT,
    ) -> "Gate":
        """Count the lines now."""
        return cls.of(gate_figures(transformed, listed).first(), threshold_pct)

    @classmethod
    def of(
        cls, counts: Mapping[str, Any], threshold_pct: float = THRESHOLD_PCT
    ) -> "Gate":
        """Judge the three counts as `with_verdict` does."""
        lines = counts["total_records"]
        invalid = counts["invalid_records"]
        share = invalid / lines * 100.0 if lines else None
        return cls(
            lines,
            invalid,
            counts["valid_records"],
            share,
            not lines or share <= threshold_pct,
            threshold_pct,
        )

    @property
    def has_report(self) -> bool:
        """Whether a report is due: not after a failed gate, and not for an empty journal."""
        return self.passed and self.total_records > 0

    def enforce(self) -> None:
        """Raise `QualityGateError` unless the gate passed."""
        if not self.passed:
            raise QualityGateError(self.invalid_pct, self.threshold_pct)

    def columns(self) -> list[Column]:
        """The figures as constant columns, named and typed as in `gate_figures`."""
        return [
            lit(self.total_records).cast("bigint").alias("total_records"),
            lit(self.invalid_records).cast("bigint").alias("invalid_records"),
            lit(self.valid_records).cast("bigint").alias("valid_records"),
            lit(self.invalid_pct).cast("double").alias("invalid_pct"),
            lit(self.passed).alias("passed"),
        ]


def compute_gate_breakdown(
    journal: DataFrame,
    accounts: DataFrame,
    year: int = YEAR,
    threshold_pct: float = THRESHOLD_PCT,
) -> DataFrame:
    """The gate's counts by source system and UTC posting month, with subtotals for each and a total."""
    counts = {
        "total_records": F.count("*"),
        "bad_date": count_if(~in_year(year)),
        "bad_account": count_if(~col("is_known")),
        "invalid_records": count_if(~is_valid(year)),
    }
    # The cube copies each input row four times, so it runs over the finest groups, not over the lines.
    groups = (
        enrich_journal(journal, accounts)
        .groupBy(
            "source_system", trunc(utc_day("posted_at"), "month").alias("posting_month")
        )
        .agg(*(count.alias(name) for name, count in counts.items()))
        .withColumn("posting_month", format_month("posting_month"))
        .cube("source_system", "posting_month")
        .agg(
            get(lit(_GROUPING_LEVELS), grouping_id().cast("int")).alias("level"),
            *(F.sum(name).alias(name) for name in counts),
        )
    )
    return with_gate_result(
        groups.select("level", "source_system", "posting_month", *counts), threshold_pct
    )
