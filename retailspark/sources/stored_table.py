"""A partitioned Parquet table with crash-safe partition overwrites."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from retailspark.sources import files


class StoredTable:
    """A plain Parquet table at ``path``, partitioned by a non-null, low-cardinality string column (e.g. month).

    Spark's dynamic partition overwrite is not atomic and cannot read the files it replaces, so each
    change is first staged in full next to the table and its partitions are recorded in a pending manifest.
    The next read or write completes any interrupted change. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, partition_column: str
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_column = partition_column
        self._claim = f"{path}_change/claimed"
        self._staged = f"{path}_change/rows"
        self._pending = f"{path}_change/pending.json"

    def create_if_absent(self, df: DataFrame | None = None) -> bool:
        """Create the table, optionally populated from ``df``. Return False if it was already created.

        Raise ``FileExistsError`` if the path exists but is not managed by this class.
        """
        if files.exists(self.spark, self._pending):
            return False
        if files.exists(self.spark, self.path) and not files.exists(
            self.spark, self._claim
        ):
            raise FileExistsError(f"'{self.path}' already holds something else.")
        files.write_metadata_file(self.spark, self._claim, "")
        if df is None:
            files.make_directory(self.spark, self.path)
        else:
            self._write_partitions(df, "static")
        files.write_metadata_file(self.spark, self._pending, "[]")
        return True

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the table, optionally filtered to ``partitions``."""
        self._finish_pending_change()
        df = (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(*self.schema.names)
        )
        return (
            df
            if partitions is None
            else df.filter(col(self.partition_column).isin(list(partitions)))
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the sorted, distinct partition values in ``df``."""
        return sorted(
            row[0] for row in df.select(self.partition_column).distinct().collect()
        )

    def replace_partitions(self, partitions: Sequence[str], df: DataFrame) -> None:
        """Overwrite ``partitions`` with ``df``, leaving other partitions unchanged."""
        self._finish_pending_change()
        if partitions:
            df.select(*self.schema.names).write.mode("overwrite").parquet(self._staged)
            files.write_metadata_file(
                self.spark, self._pending, json.dumps(list(partitions))
            )
            self._finish_pending_change()

    def upsert(
        self,
        updates_df: DataFrame,
        keys: Sequence[str],
        partitions: Sequence[str] | None = None,
    ) -> None:
        """Upsert ``updates_df``, replacing rows that match on ``keys`` and inserting the rest.

        ``partitions`` is required only if rows can move between partitions, and must then list both
        the old and the new ones.
        """
        partitions = (
            self.partitions_of(updates_df) if partitions is None else partitions
        )
        unchanged_df = self.read(partitions).join(
            updates_df.select(*keys), list(keys), "left_anti"
        )
        self.replace_partitions(
            partitions, unchanged_df.unionByName(updates_df.select(*self.schema.names))
        )

    def _finish_pending_change(self) -> None:
        # The manifest is written just before and after an overwrite, so a truncated one means nothing to recover.
        pending_partitions = files.read_json_metadata(self.spark, self._pending, [])
        if not pending_partitions:
            return
        staged_df = self.spark.read.schema(self.schema).parquet(self._staged)
        self._write_partitions(staged_df, "dynamic")
        empty_df = staged_df.drop(self.partition_column).filter(lit(False))
        for empty_partition in set(pending_partitions) - set(
            self.partitions_of(staged_df)
        ):
            empty_df.write.mode("overwrite").parquet(
                f"{self.path}/{self.partition_column}={empty_partition}"
            )
        files.write_metadata_file(self.spark, self._pending, "[]")

    def _write_partitions(self, df: DataFrame, overwrite_mode: str) -> None:
        # The rebalance hint coalesces a small partition into one file and splits a skewed one across tasks.
        writer = (
            df.select(*self.schema.names).hint("rebalance", self.partition_column).write
        )
        writer = writer.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.partitionBy(self.partition_column).parquet(self.path)
