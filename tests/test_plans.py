"""Tests that the core jobs produce physical plans that scale."""

import re
from types import SimpleNamespace

import pytest

from crossfoot.books import statements
from crossfoot.migration import balances, quality, steps
from crossfoot.migration.transform import explain_invalid, transform
from crossfoot.operators.lineage import checkpoint
from crossfoot.session import get_shared_dir
from crossfoot.sources.export import Export
from crossfoot.sources.queries import LARGE_TRANSACTIONS_SQL
from tests.support import (
    LARGE_DATA_CONF,
    BROADCAST_THRESHOLD_KEY,
    assert_same_rows,
    get_physical_plan,
    settings,
    count_shuffled_rows,
)


def shortlist(journal, _):
    return balances.build_validation_list(balances.unbalanced(journal))


@pytest.mark.parametrize(
    "job, shuffles, date_readings",
    [
        (transform, 0, 1),
        (explain_invalid, 0, 1),
        (quality.migrated_lines, 0, 1),
        (shortlist, 1, 0),
        (balances.summary, 2, 1),
    ],
)
def test_core_jobs_prune_columns_and_avoid_python_udfs(
    spark, sample, job, shuffles, date_readings
):
    export = Export(spark, sample)
    plan = get_physical_plan(job(export.journal, export.accounts))
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert plan.count("RLIKE") == date_readings
    assert not re.search("memo|Python|Window|Cartesian|NestedLoop", plan)


def test_quality_gate_scans_journal_once_and_lookup_skips_date_parsing(spark, sample):
    export = Export(spark, sample)
    assert (
        get_physical_plan(
            quality.compute_journal_gate_metrics(export.journal, export.accounts)
        ).count("FileScan parquet [transaction_id")
        == 1
    )
    assert "RLIKE" not in get_physical_plan(steps.account_lookup(spark, sample))


@pytest.mark.parametrize("job", [quality.migrated_lines, balances.balanced_lines])
def test_non_broadcast_join_shuffles_only_candidate_rows(spark, job):
    journal = spark.range(40_000).selectExpr(
        "nullif(id div 2, 0) AS transaction_id",
        "'2024-01-01' AS transaction_date",
        "1L AS account_number",
        "if(id % 100 = 0, 7, 1 - id % 2 * 2) AS amount",
    )
    accounts = spark.sql("SELECT 1L AS account_number, 'Bank' AS account_name")
    expected = job(journal, accounts).toArrow()
    with settings(spark, {BROADCAST_THRESHOLD_KEY: "1k"}):
        result_df = job(journal, accounts)
        assert 800 <= count_shuffled_rows(result_df) < 2000
        assert_same_rows(result_df, expected)


def test_general_ledger_shuffles_once_and_supports_splitting_skewed_days(spark):
    lines = checkpoint(
        spark.range(10_000).selectExpr(
            "id % 2 AS account_number",
            "date'2024-01-01' + int(least(id % 9, 4)) AS transaction_date",
            "id % 50 AS transaction_id",
            "decimal(id % 7 + 1) AS debit_amount",
            "decimal(0) AS credit_amount",
        )
    )
    with settings(spark, LARGE_DATA_CONF):
        assert count_shuffled_rows(statements.build_general_ledger(lines)) < 10_100
        assert_same_rows(
            statements.build_general_ledger(lines, lines_per_task=1000),
            statements.build_general_ledger(lines),
        )


def test_largest_lines_applies_window_group_limit_before_shuffle(spark, sample):
    export = Export(spark, sample)
    plan = get_physical_plan(
        statements.get_largest_lines(
            quality.migrated_lines(export.journal, export.accounts)
        )
    )
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_large_transactions_query_supports_aqe_skew_join(spark, store):
    lines = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 20 = 0, id, 1) AS transaction_id",
        "'' AS transaction_date",
        "id AS account_number",
        "id AS amount",
    )
    store.journal.replace(lines)
    store.accounts.replace(
        spark.sql("SELECT 1L AS account_number, 'Bank' AS account_name")
    )
    skew_join_conf = {
        BROADCAST_THRESHOLD_KEY: -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_join_conf):
        result_df = store.sql(LARGE_TRANSACTIONS_SQL, min_amount=0)
        assert len(result_df.collect()) == 60_000
        assert re.search(
            r"SortMergeJoin\(skew=true\).*LeftSemi", get_physical_plan(result_df)
        )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
    assert (
        get_shared_dir(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "/shared"}
            )
        )
        == "/shared"
    )
