"""Helpers for checkpointing intermediate results and collecting metrics in the same pass."""

from collections.abc import Callable
from typing import Any, TypeVar

from pyspark.sql import Column, DataFrame, Observation

from crossfoot.session import get_shared_dir

Result = TypeVar("Result")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory so that the data survives executor loss."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))
    return rows.checkpoint()


def observing(
    action: Callable[[DataFrame], Result], rows: DataFrame, *aggregates: Column
) -> tuple[Result, dict[str, Any]]:
    """Run an action that scans all `rows` once, and return its result with the named aggregates from that pass.

    The action must not shuffle the rows: Spark only deduplicates metrics from retried tasks in the final stage.
    """
    observation = Observation()
    return action(rows.observe(observation, *aggregates)), observation.get


def discard(rows: DataFrame) -> None:
    """Force evaluation of `rows` by writing to the noop sink."""
    rows.write.save(format="noop", mode="append")
