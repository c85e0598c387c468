"""Arrow/NumPy conversion of feature arrays, and distributed aggregation of statistics over a table."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

# Maximum number of partial sums collected to the driver per pass.
MAX_PARTIAL_SUMS = 32


def matrix(arrays: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix with one row per array."""
    arrays = arrays.combine_chunks() if isinstance(arrays, pa.ChunkedArray) else arrays
    return arrays.flatten().to_numpy().reshape(len(arrays), -1)


def matrix_to_list_array(values: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], values.ravel()
    )


class FeatureMatrices(NamedTuple):
    """An encoded ``features`` column as two matrices: numeric values and category codes."""

    numbers: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> FeatureMatrices:
        """Build the matrices from a non-empty ``features`` column."""
        return cls(*map(matrix, column.flatten()))

    def indicator_gaps(self, other: FeatureMatrices, unseen_code: int) -> np.ndarray:
        """Return pairwise Hamming distances between one-hot encodings. ``other`` must have no unseen categories."""
        distances = np.zeros((len(self.codes), len(other.codes)))
        for codes, other_codes in zip(self.codes.T, other.codes.T):
            distances += (codes[:, None] != other_codes) * (
                2.0 - (codes == unseen_code)
            )[:, None]
        return distances


class IterativeAggregator:
    """Runs repeated passes over materialized rows, summing a fixed-size statistic in each.

    Within the ``with`` block the rows are cached on the executors as serialized Arrow batches, so only
    the first pass reads and converts them. Lost batches are recomputed from the materialized rows.
    ``preprocess`` transforms each batch before caching, to avoid repeating the same work in every pass.
    If ``n_partitions`` is set, the batches are repartitioned to that many partitions.
    """

    def __init__(
        self,
        rows: DataFrame,
        preprocess: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None,
        n_partitions: int | None = None,
    ):
        serialized_df = rows.mapInArrow(
            lambda batches: _serialize_batches(
                map(preprocess, batches) if preprocess else batches
            ),
            "batch binary",
        )
        self._n_partitions = rows.rdd.getNumPartitions()
        if n_partitions and n_partitions != self._n_partitions:
            serialized_df = serialized_df.repartition(n_partitions)
            self._n_partitions = n_partitions
        # Identical plans share a cache entry; a unique tag stops one fit from unpersisting another's data.
        self._packed = serialized_df.withColumn("tag", lit(uuid.uuid4().hex))

    def __enter__(self) -> IterativeAggregator:
        self._packed.persist()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._packed.unpersist()

    def sum(self, statistic: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
        """Sum ``statistic`` over all batches into a flat array, in two stages if there are many partitions."""
        sums_df = _sum_per_partition(
            self._packed, lambda buffer: statistic(_deserialize_batch(buffer))
        )
        if self._n_partitions > MAX_PARTIAL_SUMS:
            sums_df = _sum_per_partition(
                sums_df.repartition(MAX_PARTIAL_SUMS), np.frombuffer
            )
        return sum(np.frombuffer(row.total) for row in sums_df.collect())

    def map(
        self,
        func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each partition's batches, for statistics too large to collect to the driver."""

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return func(
                _deserialize_batch(blob.as_buffer())
                for batch in batches
                for blob in batch.column(0)
            )

        return self._packed.mapInArrow(map_partition, schema)


def _deserialize_batch(buffer: pa.Buffer) -> pa.RecordBatch:
    return pa.ipc.open_stream(buffer).read_next_batch()


def _serialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema) as writer:
            writer.write_batch(batch)
        yield pa.record_batch({"batch": [sink.getvalue().to_pybytes()]})


def _sum_per_partition(
    serialized_df: DataFrame, func: Callable[[pa.Buffer], np.ndarray]
) -> DataFrame:
    """Return one row per non-empty partition, with the sum of ``func`` over its rows."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            func(blob.as_buffer()) for batch in batches for blob in batch.column(0)
        )
        if isinstance(total, np.ndarray):
            yield pa.record_batch({"total": [total.astype(np.float64).tobytes()]})

    return serialized_df.mapInArrow(sum_partition, "total binary")
