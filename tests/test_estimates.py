"""Tests that sketch and sampling estimates match exact results within their error bounds."""

import bisect
import math
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, median

from crossfoot.audit import estimates, queries, sampling
from crossfoot.definitions import load_definition
from crossfoot.migration.transform import in_year, with_day
from crossfoot.sources.csv_files import read_csv
from crossfoot.sources.export import Export
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


@pytest.fixture(params=["sample", "awkward", "busy"])
def journal(request, spark):
    if request.param != "busy":
        return Export(spark, request.getfixturevalue(request.param)).journal
    # Per-account cardinality far exceeds what the sketches can represent exactly.
    return spark.range(0, 150_000, numPartitions=3).selectExpr(
        "id div 2 AS transaction_id",
        "concat('2024-0', 1 + id % 2, '-01') AS transaction_date",
        "if(id % 100 = 0, 2L, 1L) AS account_number",
        "CAST(if(id % 2 = 0, id, -floor(100000 / (1 + id % 9973))) / 100 AS DECIMAL(18, 2)) AS amount",
    )


def test_distinct_transaction_estimates_are_within_tolerance(journal):
    ids_by_account_month = {}
    for line in with_day(journal).filter(in_year()).toArrow().to_pylist():
        if line["transaction_id"] is not None and line["account_number"] is not None:
            for month in (0, line["day"].month):
                ids_by_account_month.setdefault(
                    (line["account_number"], month), []
                ).append(line["transaction_id"])
    actual = estimates.estimate_distinct_transactions(journal).collect()
    assert sorted(row[:2] for row in actual) == sorted(ids_by_account_month)
    for account, month, line_count, estimate in actual:
        assert line_count == len(ids_by_account_month[account, month])
        assert estimate == pytest.approx(
            len(set(ids_by_account_month[account, month])), rel=0.03, abs=1
        )


def test_amount_quantiles_are_within_rank_tolerance(journal):
    magnitudes = {}
    for account, magnitude in collect_sorted_rows(
        journal.dropna(subset="amount").select("account_number", F.abs("amount"))
    ):
        magnitudes.setdefault(account, []).append(magnitude)
    actual = estimates.estimate_amount_quantiles(journal).collect()
    assert Counter(row.account_number for row in actual) == Counter(magnitudes.keys())
    for account, count, *quantiles in actual:
        values = magnitudes[account]
        assert count == len(values)
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect.bisect_left(values, value) + 1
            max_rank = bisect.bisect_right(values, value)
            tolerance = 0.002 * count + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= probability * count <= max_rank + tolerance


def test_frequent_amount_estimates_are_within_error_bounds(journal):
    counts = Counter(
        abs(amount)
        for (amount,) in collect_sorted_rows(journal.select("amount"))
        if amount
    )
    line_count = counts.total()
    actual = estimates.estimate_frequent_amounts(journal).collect()
    assert {row.magnitude for row in actual} >= {
        value for value, count in counts.items() if count >= line_count / 1000
    }
    for magnitude, estimate, total_lines in actual:
        assert total_lines == line_count
        assert counts[magnitude] >= line_count / 2000
        assert 0 <= estimate - counts[magnitude] <= line_count / 2000


@pytest.mark.parametrize(
    "threshold_pct, verdict", [(10, "pass"), (3, "unsure"), (0.5, "fail")]
)
def test_sampled_quality_gate_confidence_interval_contains_true_rate(
    spark, sample, threshold_pct, verdict
):
    export = Export(spark, sample)
    [(line_count, _, _, true_pct, _)] = collect_sorted_rows(
        run_sql(sample, load_definition("quality_gate"))
    )
    actual = estimates.estimate_quality_gate(
        export.journal, export.accounts, 0.2, threshold_pct=threshold_pct
    ).first()
    assert actual.sample_size == pytest.approx(0.2 * line_count, rel=0.1)
    assert actual.low_pct < true_pct < actual.high_pct
    assert actual.verdict == verdict
    # The sample proportion is exactly 1.96 standard errors from each Wilson interval bound.
    for bound in (actual.low_pct, actual.high_pct):
        assert abs(actual.estimated_pct - bound) == pytest.approx(
            1.96 * math.sqrt(bound * (100 - bound) / actual.sample_size)
        )


def test_full_sample_matches_exact_quality_gate_counts(spark, awkward):
    export = Export(spark, awkward)
    actual = estimates.estimate_quality_gate(
        export.journal, export.accounts, fraction=1.0
    ).first()
    assert (
        actual[:2]
        == collect_sorted_rows(run_sql(awkward, load_definition("quality_gate")))[0][:2]
    )


def test_empty_sample_returns_unsure_verdict(spark, empty):
    assert_same_rows(
        queries.sampled_quality_gate(spark, empty), [(0, 0, None, None, None, "unsure")]
    )


@pytest.mark.parametrize("export", ["sample", "awkward"])
def test_audit_sample_meets_period_quotas_and_writes_complete_transactions(
    spark, request, tmp_path, export
):
    data_dir = request.getfixturevalue(export)
    transaction_headers = {
        row["transaction_id"]: (
            str(row["first_date"] or "undated")[:7],
            row["line_count"],
        )
        for row in run_sql(data_dir, load_definition("transaction_totals")).to_pylist()
        if row["transaction_id"] is not None
    }
    period_sizes = Counter(period for period, _ in transaction_headers.values())
    sampled_rows = queries.audit_sample(spark, data_dir, str(tmp_path)).collect()
    expected = [
        (period, index + 1, size)
        for period, size in period_sizes.items()
        for index in range(math.ceil(size / 100))
    ]
    assert sorted(row[:3] for row in sampled_rows) == sorted(expected)
    assert all(
        transaction_headers.pop(row.transaction_id) == (row.period, row.line_count)
        for row in sampled_rows
    )
    journal_df = Export(spark, data_dir).journal
    assert_same_rows(
        read_csv(spark, str(tmp_path / "audit_sample"), journal_df.schema),
        journal_df.filter(
            col("transaction_id").isin([row.transaction_id for row in sampled_rows])
        ),
    )


def test_sampling_is_deterministic_per_seed_and_unbiased_by_id(spark, sample):
    journal_df = Export(spark, sample).journal
    fraction = Fraction(1, 10)
    sampled_df = sampling.sample_transactions_by_period(journal_df, fraction)
    assert_same_rows(
        sampling.sample_transactions_by_period(
            journal_df.repartition(5, "amount"), fraction
        ),
        sampled_df,
    )
    assert collect_sorted_rows(
        sampling.sample_transactions_by_period(journal_df, fraction, seed=7)
    ) != collect_sorted_rows(sampled_df)
    median_id = (
        journal_df.select("transaction_id")
        .distinct()
        .agg(median("transaction_id"))
        .first()[0]
    )
    below_median = [row.transaction_id < median_id for row in sampled_df.collect()]
    assert abs(sum(below_median) - len(below_median) / 2) <= 2 * math.sqrt(
        len(below_median)
    )
