"""SparkSession setup and helpers for checkpointing, partitioning and running actions concurrently."""

from __future__ import annotations

import atexit
import gc
import math
import os
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 10
MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 16 << 20

# Counting distinct orders reuses the partitioning of the order join. Without this setting, Spark
# skips skew join optimization to preserve that partitioning.
RUNTIME_DEFAULTS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

# Config key for the target shuffle partition size. Order lines expand to over 20x their shuffle size
# when sorted and grouped, so Spark's 64 MB default would need gigabytes of memory per task.
PARTITION_SIZE_SETTING = "spark.retailspark.shuffle.partitionSize"
DEFAULT_PARTITION_SIZE = "8m"

_INITIAL_PARTITION_NUM_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
_ADVISORY_PARTITION_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Tuned for local mode: one task per core even for small files, and a throughput-oriented garbage collector.
LOCAL_DEFAULTS = {
    "spark.sql.shuffle.partitions": str(os.cpu_count() or 8),
    "spark.sql.files.openCostInBytes": "512k",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
}

_checkpoint_dir_lock = threading.Lock()


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, the launcher's setting is used."""
    builder = SparkSession.builder.appName("retailspark").config(
        map=STARTUP_DEFAULTS | RUNTIME_DEFAULTS
    )
    if master:
        builder = builder.master(master).config(
            map=LOCAL_DEFAULTS if _is_local(master) else {}
        )
    return builder.config(map=dict(options or {})).getOrCreate()


def apply_runtime_defaults(spark: SparkSession) -> None:
    """Apply the configs that the query plans rely on to an existing session, unless they are already set."""
    for key, value in RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def tune_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Scale the shuffle partition count with the input size to keep per-task memory bounded.

    The count only increases and the target size only decreases; an input that fits in one partition
    changes no config. Unlike an explicit partition count, these configs still allow skew join optimization.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    target_bytes = parse_bytes(
        spark.conf.get(PARTITION_SIZE_SETTING, DEFAULT_PARTITION_SIZE)
    )
    if target_bytes < min(
        input_bytes, parse_bytes(spark.conf.get(_ADVISORY_PARTITION_SIZE_SETTING))
    ):
        spark.conf.set(_ADVISORY_PARTITION_SIZE_SETTING, target_bytes)
    if input_bytes > target_bytes * _get_shuffle_partitions(spark):
        spark.conf.set(
            _INITIAL_PARTITION_NUM_SETTING, math.ceil(input_bytes / target_bytes)
        )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder, removed at exit.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not _is_local(sc.master):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="retailspark-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, requested: str | None, name: str) -> str:
    """Return the requested output directory, defaulting to a unique path under the checkpoint directory."""
    if requested:
        return str(requested).rstrip("/")
    return f"{get_checkpoint_dir(spark)}/retailspark/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that the result survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as a new Parquet table under the checkpoint directory and read it back.

    Unlike a checkpoint, the table supports column and partition pruning and has accurate size statistics.
    """
    spark = df.sparkSession
    output_dir = resolve_output_dir(spark, None, name)
    df.write.partitionBy(*partition_by).parquet(output_dir)
    return spark.read.schema(df.schema).parquet(output_dir).select(*df.columns)


def trigger_shuffle_cleanup(spark: SparkSession) -> None:
    """Trigger garbage collection so that Spark's ContextCleaner removes unreferenced shuffle files.

    The cleaner only detects them after a full GC, which Spark itself requests just once every 30 minutes.
    """
    gc.collect()
    spark._jvm.System.gc()


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Return ``lookup_df`` with a broadcast hint if it is within the row and byte limits, otherwise unchanged."""
    arrow_table = lookup_df.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if (
        arrow_table.num_rows > MAX_BROADCAST_ROWS
        or arrow_table.nbytes > MAX_BROADCAST_BYTES
    ):
        return lookup_df
    return broadcast(
        lookup_df.sparkSession.createDataFrame(arrow_table, lookup_df.schema)
    )


def repartition_for_compute(
    df: DataFrame, *keys: str, n_groups: int | None = None
) -> DataFrame:
    """Repartition by ``keys`` for work that is compute-intensive relative to its data size.

    AQE coalesces shuffle partitions by size, which would put many model fits in one task; an explicit
    partition count prevents that. With ``n_groups``, most groups get their own task.
    """
    if n_groups:
        return df.repartition(4 * n_groups, *keys)
    return df.repartition(_get_shuffle_partitions(df.sparkSession), *keys)


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run an independent Spark action for each item concurrently to improve cluster utilization."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in input order."""
    return map_concurrently(spark, lambda action: action(), actions)


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(
        spark.conf.get(_INITIAL_PARTITION_NUM_SETTING, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )


def _is_local(master: str) -> bool:
    return master.partition("[")[0] == "local"
