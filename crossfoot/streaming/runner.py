"""Utilities for reading file streams, running streaming queries, and writing each micro-batch exactly once."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from crossfoot.operators.lineage import discard
from crossfoot.session import apply_default_settings, is_local_mode
from crossfoot.sources.store import Table

# Limit the micro-batch size when processing a backlog.
_BATCH_BYTES_PER_CORE = 256 * 2**20

# Use RocksDB because state is never evicted and would outgrow the JVM heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def create_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a reader that limits micro-batches by file count if given, or else by bytes scaled to cluster size."""
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option(
        "maxBytesPerTrigger",
        spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE,
    )


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet file or directory as a streaming DataFrame."""
    # The file stream source rejects a single-file path but accepts a glob that matches only that path.
    parent, separator, basename = path.rstrip("/").rpartition("/")
    return (
        create_stream_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(f"{parent}{separator}{{{basename}}}")
    )


@dataclass(frozen=True)
class Stream:
    """A streaming DataFrame and the callback that writes its micro-batches.

    `store_batch` also receives an idempotency tag that is unique per batch and stable on replay after a restart.
    """

    rows: DataFrame
    store_batch: Callable[[DataFrame, str], None]
    output_mode: str = "append"
    before_start: Callable[[], None] | None = None

    def start(self, checkpoint_dir: str, every: str | None = None) -> StreamingQuery:
        """Start or resume the query with trigger interval `every` (e.g. "1 minute"), or `availableNow` if unset."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            query_id = batch.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            self.store_batch(batch, f"{query_id}-{batch_id}")

        if self.before_start:
            self.before_start()
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.rows.writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        with _use_state_store_defaults(self.rows.sparkSession):
            return writer.start(checkpointLocation=checkpoint_dir)

    def drain(self, checkpoint_dir: str) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(checkpoint_dir).awaitTermination()


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs so that a query can copy them at startup."""
    settings = dict(_STATE_STORE_DEFAULTS)
    if is_local_mode(spark):
        # Each shuffle partition opens and commits a state store per batch, and Spark defaults to 200 partitions.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    applied_keys = apply_default_settings(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for reuse within the context, and unpersist it on exit."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


def append_once(table: Table, batch: DataFrame, tag: str) -> None:
    """Append the batch idempotently, skipping the write if it was committed before a restart."""
    if table.has_write(tag):
        # Evaluate the batch anyway: a stateful query commits its state only when the batch is computed.
        discard(batch)
    else:
        table.append(batch, tag)
