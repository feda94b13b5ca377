"""Transaction history for a stream, bucketed by id range so that each batch reads only the buckets it needs.

    <path>/bucket=<n>/write=<batch>.<attempt>/    a batch's rows for one range of transaction ids
    <path>/finished/<batch>                       commit marker identifying the successful attempt

Ids increase over time, so a batch touches only the latest few buckets, plus one per very late line.
With random ids, every batch would touch every bucket: results stay correct, but nothing is pruned.
"""

import uuid
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, shiftright

from crossfoot.sources.folders import Folder

# Bucket ids wrap around at this value, which bounds the directory count and the list collected to the driver.
_NUM_BUCKETS = 2**16
_MIN_IDS_PER_BUCKET = 256
_BUCKET_BITS_KEY = "bucket_bits"


class History:
    """Append-only store for rows with an integer `transaction_id`, written idempotently per batch."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = path
        self._folder = Folder(spark, path)
        self._finished = Folder(spark, f"{path}/finished")

    def add(self, df: DataFrame, tag: str) -> None:
        """Append the batch identified by `tag`, unless it was already committed before a restart."""
        if self._finished.has(tag) or df.isEmpty():
            return
        if not self._folder.has(_BUCKET_BITS_KEY):
            self._folder.write_note(_BUCKET_BITS_KEY, str(_estimate_bucket_bits(df)))
        attempt_id = f"{tag}.{uuid.uuid4().hex}"
        (
            df.withColumns({"bucket": self._bucket(), "write": lit(attempt_id)})
            .hint("rebalance", "bucket")
            .write.parquet(self._path, mode="append", partitionBy=["bucket", "write"])
        )
        self._finished.write_note(tag, f"write={attempt_id}")

    def near(self, ids_df: DataFrame, template_df: DataFrame, tag: str) -> DataFrame:
        """Read committed rows in the buckets covering `ids_df` with `template_df`'s schema, excluding batch `tag`."""
        spark, paths = template_df.sparkSession, []

        @cache
        def should_read(write: str) -> bool:
            batch_tag = write.removeprefix("write=").rpartition(".")[0]
            return (
                batch_tag != tag
                and self._finished.has(batch_tag)
                and self._finished.read_note(batch_tag) == write
            )

        if self._folder.has(_BUCKET_BITS_KEY):
            for (bucket_id,) in ids_df.select(self._bucket()).distinct().collect():
                bucket_dir = f"{self._path}/bucket={bucket_id}"
                paths += [
                    f"{bucket_dir}/{write}"
                    for write in Folder(spark, bucket_dir).names()
                    if should_read(write)
                ]
        return (
            spark.read.schema(template_df.schema).parquet(*paths)
            if paths
            else template_df.limit(0)
        )

    def _bucket(self) -> Column:
        return shiftright(
            "transaction_id", int(self._folder.read_note(_BUCKET_BITS_KEY))
        ).bitwiseAND(_NUM_BUCKETS - 1)


def _estimate_bucket_bits(first_batch: DataFrame) -> int:
    """Estimate the bucket width, in bits, that gives about one bucket per core for batches similar to the first."""
    q1, q3 = first_batch.approxQuantile("transaction_id", [0.25, 0.75], 0.01)
    ids_per_core = (
        2 * (q3 - q1) / first_batch.sparkSession.sparkContext.defaultParallelism
    )
    return min(62, int(max(ids_per_core, _MIN_IDS_PER_BUCKET)).bit_length() - 1)
