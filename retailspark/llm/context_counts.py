"""Exact next-byte counts for every context of up to ``MAX_ORDER`` bytes.

An n-gram packs a byte and the ``MAX_ORDER`` preceding bytes into an integer, oldest in the lowest bits. A key packs
the context length, context bytes and next byte, from high to low bits. Keys are lossless, so contexts never collide.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    size,
    struct,
)

from retailspark.llm.arrays import RaggedArray, lengths_to_offsets, run_offsets
from retailspark.session import materialize

MAX_ORDER = 4
GRAM_BITS = 8 * (MAX_ORDER + 1)
RARE_COUNTS_COLUMN = "_rare_counts"

# Sorted keys, and the exclusive prefix sums of their counts followed by the total.
CountTable = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class ContextCounts:
    """A broadcast ``CountTable`` of the most frequent contexts, and a DataFrame of the remaining ones, if any."""

    common: Broadcast
    rare: DataFrame | None

    @property
    def columns(self) -> list[Column]:
        """The columns added by ``attach``, which a task passes to ``get_count_tables``."""
        return [] if self.rare is None else [col(RARE_COUNTS_COLUMN)]

    def attach(
        self,
        df: DataFrame,
        map_ngrams: Callable[[Callable[[RaggedArray], pa.Array], str], Column],
    ) -> DataFrame:
        """Join each row with the counts it needs that are not in the broadcast table.

        ``map_ngrams(func, schema)`` must return a column that applies ``func`` to the rows' n-grams.
        """
        if self.rare is None:
            return df
        common = self.common
        missing_contexts = map_ngrams(
            lambda ngrams: _find_missing_contexts(common.value, ngrams), "array<long>"
        )
        # Materialize the generated row ids before using them as a join key.
        with_row_ids = materialize(
            df.withColumn("_row_number", monotonically_increasing_id())
        )
        rare_counts = (
            with_row_ids.select("_row_number", missing_contexts.alias("contexts"))
            .select("_row_number", explode("contexts").alias("context"))
            .join(self.rare, "context")
            .groupBy("_row_number")
            .agg(flatten(collect_list("entries")).alias(RARE_COUNTS_COLUMN))
        )
        return with_row_ids.join(rare_counts, "_row_number", "left").drop("_row_number")


def count_contexts(ngrams: DataFrame, max_broadcast_counts: int) -> ContextCounts:
    """Sum ``count`` by context and next byte for every order. The n-gram is read from the low bits of ``key``."""
    next_byte = shiftright("key", 8 * MAX_ORDER).bitwiseAND(0xFF)
    context_bytes = col("key").bitwiseAND((1 << 8 * MAX_ORDER) - 1)
    keys = [
        shiftleft(shiftright(context_bytes, 8 * (MAX_ORDER - order)), 8)
        + next_byte
        + (order << GRAM_BITS)
        for order in range(MAX_ORDER + 1)
    ]
    contexts = materialize(
        ngrams.select(explode(array(*keys)).alias("key"), "count")
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
        .groupBy(shiftright("key", 8).alias("context"))
        .agg(
            F.sum("count").alias("uses"),
            collect_list(struct("key", "count")).alias("entries"),
        )
    )
    frequency_buckets = contexts.groupBy(floor(4 * log2("uses"))).agg(
        F.min("uses").alias("lowest"), F.sum(size("entries")).alias("n_counts")
    )
    n_counts, is_common = 0, lit(False)
    for bucket in sorted(frequency_buckets.collect(), reverse=True):
        n_counts += bucket.n_counts
        if n_counts <= max_broadcast_counts:
            is_common = col("uses") >= bucket.lowest
    common_entries = contexts.where(is_common).select(inline("entries")).toArrow()
    common = ngrams.sparkSession.sparkContext.broadcast(
        _build_count_table(*common_entries.columns)
    )
    return ContextCounts(
        common, contexts.where(~is_common) if n_counts > max_broadcast_counts else None
    )


def get_count_tables(common: Broadcast, *rare_counts: pa.Array) -> list[CountTable]:
    """Return the broadcast and rare count tables for a batch of rows. No context is in more than one table."""
    return [
        common.value,
        *(_build_count_table(*entries.flatten().flatten()) for entries in rare_counts),
    ]


def context_keys(ngrams: np.ndarray, order: int) -> np.ndarray:
    """Return each n-gram's key for a context of ``order`` bytes."""
    ngrams = ngrams.view(np.int64)
    contexts = (ngrams & (1 << 8 * MAX_ORDER) - 1) >> 8 * (MAX_ORDER - order)
    return order << GRAM_BITS | contexts << 8 | ngrams >> 8 * MAX_ORDER & 0xFF


def lookup_bit_counts(
    tables: list[CountTable], keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (n_keys, 8) counts of the observed bit and of its complement, given the context and preceding bits."""
    prefix_counts = np.zeros((9, len(keys)), np.int64)
    for table_keys, cum_counts in tables:
        # Bytes with a common bit prefix form a contiguous range of the sorted keys; each further bit splits it in two.
        low = cum_counts[table_keys.searchsorted(keys & ~0xFF)]
        high = cum_counts[table_keys.searchsorted(keys | 0xFF, "right")]
        prefix_counts[0] += high - low
        for shift in range(7, -1, -1):
            prefix = keys >> shift
            middle = cum_counts[table_keys.searchsorted((prefix | 1) << shift)]
            is_set = (prefix & 1).astype(bool)
            low = np.where(is_set, middle, low)
            high = np.where(is_set, high, middle)
            prefix_counts[8 - shift] += high - low
    return prefix_counts[1:].T, (prefix_counts[:-1] - prefix_counts[1:]).T


def _build_count_table(keys: pa.Array, counts: pa.Array) -> CountTable:
    unique_keys, first_indices = np.unique(keys.to_numpy(), return_index=True)
    return unique_keys, lengths_to_offsets(counts.to_numpy()[first_indices])


def _find_missing_contexts(table: CountTable, ngrams: RaggedArray) -> pa.Array:
    """Return each row's distinct n-gram contexts that are missing from the table."""
    (table_keys, _), (codes, unique_ngrams) = table, pd.factorize(ngrams.values)
    required_contexts = np.stack(
        [context_keys(unique_ngrams, order) >> 8 for order in range(MAX_ORDER + 1)]
    )
    contexts, inverse = np.unique(required_contexts, return_inverse=True)
    is_missing = table_keys.searchsorted(contexts << 8) == table_keys.searchsorted(
        contexts + 1 << 8
    )
    row_ids, pair_keys = ngrams.owners(), []
    for context_ids in inverse.reshape(required_contexts.shape):
        positions = np.flatnonzero(is_missing[context_ids][codes])
        pair_keys.append(
            row_ids[positions] * len(contexts) + context_ids[codes[positions]]
        )
    pair_keys = np.sort(np.concatenate(pair_keys))
    rows, missing_ids = np.divmod(pair_keys[run_offsets(pair_keys)[:-1]], len(contexts))
    return pa.ListArray.from_arrays(
        rows.searchsorted(np.arange(ngrams.n_rows + 1)), contexts[missing_ids]
    )
