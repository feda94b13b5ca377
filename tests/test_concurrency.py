"""Tests for running independent jobs concurrently."""

import threading
import time

import pytest

from crossfoot.operators.concurrency import meanwhile, run_concurrently
from crossfoot.plans.run_log import RunLog


def fail():
    raise OSError("disk full")


def test_jobs_run_concurrently_and_inherit_local_properties(spark):
    start_barrier = threading.Barrier(2, timeout=30)
    sc = spark.sparkContext

    def run_job(num_rows):
        start_barrier.wait()
        return spark.range(num_rows).count(), sc.getLocalProperty("team")

    sc.setLocalProperty("team", "ledger")
    try:
        assert run_concurrently(spark, lambda: run_job(2), lambda: run_job(3)) == [
            (2, "ledger"),
            (3, "ledger"),
        ]
    finally:
        sc.setLocalProperty("team", None)


@pytest.mark.parametrize("order", [1, -1])
def test_error_is_raised_only_after_all_jobs_finish(spark, order):
    completed = []
    jobs = [fail, lambda: completed.append(time.sleep(0.2))]
    with pytest.raises(OSError, match="disk full"):
        run_concurrently(spark, *jobs[::order])
    assert completed


def test_background_error_is_captured_in_future(spark):
    with meanwhile(spark, fail) as [future]:
        pass
    assert isinstance(future.exception(), OSError)


def test_concurrent_log_writes_are_all_persisted(spark, tmp_path):
    log = RunLog(spark, str(tmp_path))
    events = [f"wrote {index}" for index in range(8)]
    run_concurrently(spark, *(lambda event=event: log.add(event) for event in events))
    assert (
        sorted(entry.event for entry in RunLog(spark, str(tmp_path)).entries) == events
    )
