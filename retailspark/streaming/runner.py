"""Run streaming queries incrementally with the ``availableNow`` trigger.

Each call processes the files that arrived since the last call with the same output directory and
then stops; a scheduler controls the run frequency. Duplicate and arbitrarily late rows must still
be counted exactly once, so no watermark is set. State therefore grows without bound, and is kept
on disk in RocksDB and checkpointed next to the output.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.streaming import DataStreamWriter

# Maximum row count for broadcasting a micro-batch's order IDs.
SMALL_BATCH_ROWS = 500_000

STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting state rows for the progress report would cost a lookup per write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_start_lock = threading.Lock()


class MicroBatch(NamedTuple):
    """A streaming micro-batch. A replayed batch has the same batch ID (``number``) and rows as the original."""

    number: int
    rows: DataFrame
    n_rows: int

    def narrow(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to this batch's order IDs if the batch is small; otherwise return it unchanged.

        The broadcast semi join scans a large table without shuffling it.
        """
        if self.n_rows > SMALL_BATCH_ROWS:
            return df
        return df.join(broadcast(self.rows.select("order_id")), "order_id", "left_semi")


def deduplicate_stream(rows: DataFrame, *key: str) -> DataFrame:
    """Deduplicate a stream by ``key``, assuming that rows with the same key are identical.

    Streaming deduplication shuffles all duplicates of a key to one task, so each Arrow batch is
    deduplicated locally first to reduce skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct_rows = (
                pa.table(batch)
                .group_by(batch.schema.names, use_threads=False)
                .aggregate([])
            )
            yield from distinct_rows.cast(batch.schema).to_batches()

    return rows.mapInArrow(deduplicate_batches, rows.schema).dropDuplicates(list(key))


def for_each_batch(
    rows: DataFrame,
    folder: str,
    process_batch: Callable[[MicroBatch], None],
    output_mode: str = "append",
) -> None:
    """Call ``process_batch`` on each micro-batch. It must be idempotent, as a restart may replay the last batch.

    Spark does not optimize skewed joins in a stateful stream, so each batch is staged to Parquet and
    read back as a batch DataFrame of known size before it is joined with static tables.
    """
    spark = rows.sparkSession
    staging_path = f"{folder}/current_batch"
    schema = rows.schema

    def stage_and_process(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.write.mode("overwrite").parquet(staging_path)
        staged_df = spark.read.schema(schema).parquet(staging_path)
        process_batch(MicroBatch(batch_id, staged_df, staged_df.count()))

    _run_until_caught_up(
        spark,
        rows.writeStream.outputMode(output_mode).foreachBatch(stage_and_process),
        folder,
    )


def append_rows(rows: DataFrame, folder: str, table_name: str) -> DataFrame:
    """Append a stream to a Parquet table with exactly-once semantics and return the table."""
    path = f"{folder}/{table_name}"
    _run_until_caught_up(
        rows.sparkSession,
        rows.writeStream.format("parquet").option("path", path),
        folder,
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _run_until_caught_up(
    spark: SparkSession, writer: DataStreamWriter, folder: str
) -> None:
    with _start_lock, _use_state_store_defaults(spark):
        query = (
            writer.option("checkpointLocation", f"{folder}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for any unset state store configs.

    A query copies the session config when it starts, so the session can be restored right afterwards.
    """
    unset_keys = [
        key for key in STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
    ]
    try:
        for key in unset_keys:
            spark.conf.set(key, STATE_STORE_DEFAULTS[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
