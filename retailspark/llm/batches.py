"""Helpers for applying vectorized functions to Spark's Arrow batches in bounded-size slices."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from retailspark.llm.arrays import run_offsets
from retailspark.session import repartition_for_compute

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)

DEFAULT_SLICE_BYTES = 1 << 20
BUFFER_ROWS = 1 << 16
COUNT_BUFFER_ROWS = 1 << 20


def sanitize_utf8(text_col: Column | str) -> Column:
    """Replace malformed UTF-8 in a text column with the Unicode replacement character."""
    return make_valid_utf8(text_col)


def text_slices(
    texts: pa.Array, slice_bytes: int = DEFAULT_SLICE_BYTES
) -> Iterator[slice]:
    """Split a batch on row boundaries into slices of roughly ``slice_bytes`` bytes."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy()
    return (
        slice(*bounds)
        for bounds in pairwise(run_offsets(np.cumsum(sizes) // slice_bytes).tolist())
    )


def row_slices(rows: Rows, max_rows: int) -> Iterator[Rows]:
    """Split an array or batch into slices of at most ``max_rows`` rows."""
    return (rows.slice(start, max_rows) for start in range(0, len(rows), max_rows))


def map_texts(
    map_fn: Callable[..., pa.Array],
    schema: str,
    text_col: Column | str,
    *extra_cols: Column,
    slice_bytes: int = DEFAULT_SLICE_BYTES,
) -> Column:
    """Apply ``map_fn`` to slices of ``text_col`` and any extra columns in an Arrow UDF."""

    def apply(*columns: pa.Array) -> pa.Array:
        slices = text_slices(columns[0], slice_bytes)
        return pa.concat_arrays(
            [map_fn(*(column[row_slice] for column in columns)) for row_slice in slices]
        )

    # The UDF is deterministic, but is marked otherwise so Spark does not re-evaluate it for a filter on its result.
    return arrow_udf(apply, schema).asNondeterministic()(
        sanitize_utf8(text_col), *extra_cols
    )


def count_keys(
    documents: DataFrame,
    text_col: str,
    key_fn: Callable[[pa.Array], np.ndarray],
    slice_bytes: int = DEFAULT_SLICE_BYTES,
) -> DataFrame:
    """Return ``key`` and ``count`` for the 64-bit keys that ``key_fn`` extracts, using map-side pre-aggregation."""

    def count_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch[0], slice_bytes):
                keys, counts = np.unique(
                    key_fn(batch[0][row_slice]), return_counts=True
                )
                yield pa.record_batch({"key": keys.view(np.int64), "count": counts})

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slice_counts in coalesce_batches(count_slices(batches), COUNT_BUFFER_ROWS):
            keys = slice_counts["key"].dictionary_encode()
            counts = np.bincount(
                keys.indices.to_numpy(), slice_counts["count"].to_numpy()
            )
            yield pa.record_batch(
                {"key": keys.dictionary, "count": counts.astype(np.int64)}
            )

    partial_counts = documents.select(sanitize_utf8(text_col)).mapInArrow(
        count_partition, "key long, count long"
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def map_tiles(
    df: DataFrame,
    map_fn: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    combine_fn: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None,
) -> DataFrame:
    """Group rows by ``tile`` and apply ``map_fn`` to each group. The caller must keep tile sizes bounded.

    Tiles share Arrow batches, which keeps the overhead of many small tiles low. ``combine_fn`` is an
    optional map-side combiner that reduces the results of several tiles within the task.
    """

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = coalesce_batches(
            map(map_fn, _iter_sorted_tiles(batches)), BUFFER_ROWS
        )
        return map(combine_fn, results) if combine_fn else results

    return (
        repartition_for_compute(df, "tile")
        .sortWithinPartitions("tile")
        .mapInArrow(map_partition, schema)
    )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they reach ``min_rows`` rows. The last batch may be smaller."""
    buffer, buffered_rows = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= min_rows:
            coalesced = pa.concat_batches(buffer)
            buffer = []
            buffered_rows = 0
            yield coalesced
    if buffer:
        yield pa.concat_batches(buffer)


def _iter_sorted_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_tile_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            tile_ids = batch["tile"].to_numpy()
            for start, stop in pairwise(run_offsets(tile_ids).tolist()):
                yield tile_ids[start], batch.slice(start, stop - start)

    for _, group in groupby(iter_tile_slices(), itemgetter(0)):
        first, *rest = (tile_slice for _, tile_slice in group)
        yield pa.concat_batches([first, *rest]) if rest else first
