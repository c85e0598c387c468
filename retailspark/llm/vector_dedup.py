"""Near-duplicate embedding detection using Euclidean p-stable LSH (Datar et al., 2004) and exact cosine checks."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    count,
    explode,
    lit,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from retailspark.llm.arrays import GOLDEN_GAMMA, splitmix64_finalize
from retailspark.llm.batches import map_tiles, row_slices
from retailspark.llm.blocks import (
    MatchFunction,
    find_matching_components,
    assign_pair_tiles,
)
from retailspark.llm.components import with_component
from retailspark.llm.vectors import clean_vectors, to_matrix, l2_normalize_rows
from retailspark.operators.frames import aggregate_for_skew_join
from retailspark.session import materialize

_ROWS_PER_PROJECTION = 1024
# Safety margin so that rounding error cannot invalidate the triangle inequality bound.
_CORE_MARGIN = 1e-9


@dataclass(frozen=True)
class PStableLSHConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Each of ``n_tables`` hash tables buckets unit vectors by ``n_projections`` Gaussian projections, quantized
    into cells of ``cell_width`` times the distance at which cosine similarity equals ``threshold``. With the
    defaults, a pair at the threshold is missed with probability about 4e-6, and two orthogonal vectors collide
    in a given table with probability about 2e-6. ``block_vectors`` bounds per-task memory and does not affect
    the result.
    """

    threshold: float = 0.98
    n_tables: int = 64
    n_projections: int = 10
    cell_width: float = 5.0
    seed: int = 0
    block_vectors: int = 1024

    def __post_init__(self) -> None:
        if not 0 < self.threshold < 1:
            raise ValueError("The cosine threshold must lie strictly between 0 and 1.")

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return bucket ids of shape (n_vectors, n_tables), each a hash of the table and the vector's cell."""
        rng = np.random.default_rng([self.seed, unit_vectors.shape[1]])
        n_hashes = self.n_tables * self.n_projections
        width = self.cell_width * math.sqrt(2 - 2 * self.threshold)
        projected = unit_vectors @ rng.standard_normal(
            (unit_vectors.shape[1], n_hashes)
        ) / width + rng.random(n_hashes)
        cells = (
            np.floor(projected).astype(np.int64).view(np.uint64)
            + np.arange(n_hashes, dtype=np.uint64) * GOLDEN_GAMMA
        )
        return (
            splitmix64_finalize(cells)
            .reshape(len(unit_vectors), self.n_tables, -1)
            .sum(axis=2)
            .view(np.int64)
        )

    def hash_batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in _split_by_dimension(batches):
            buckets = self.buckets(l2_normalize_rows(to_matrix(batch["vector"])))
            bucket_lists = pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * self.n_tables, buckets.ravel()
            )
            yield batch.drop_columns("vector").append_column("buckets", bucket_lists)

    def matcher(self, vectors: pa.Array) -> MatchFunction:
        unit_vectors = l2_normalize_rows(to_matrix(vectors))
        return (
            lambda index, candidates: unit_vectors[candidates] @ unit_vectors[index]
            >= self.threshold
        )

    def mark_cores(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Flag vectors within half the threshold angle of their ``centre`` as ``core``.

        By the triangle inequality, core vectors that share a centre are all linked to each other.
        """
        for batch in _split_by_dimension(batches):
            similarities = (
                l2_normalize_rows(to_matrix(batch["vector"]))
                * l2_normalize_rows(to_matrix(batch["centre"]))
            ).sum(axis=1)
            is_core = similarities >= math.sqrt((1 + self.threshold) / 2) + _CORE_MARGIN
            yield batch.drop_columns("centre").append_column("core", pa.array(is_core))

    def count_links(self, tile: pa.RecordBatch) -> pa.RecordBatch:
        """Count each vector's links within a tile, weighting every linked vector by its ``copies``."""
        unit_vectors = l2_normalize_rows(to_matrix(tile["vector"]))
        copies = tile["copies"].to_numpy()
        side = tile["side"].to_numpy()
        is_left, is_right = side <= 0, side >= 0
        adjacency = unit_vectors[is_left] @ unit_vectors[is_right].T >= self.threshold
        if not side.any():
            adjacency = np.triu(adjacency, 1)
        n_links = np.zeros(len(tile), np.int64)
        n_links[is_left] += adjacency @ copies[is_right]
        n_links[is_right] += copies[is_left] @ adjacency
        return pa.record_batch({"id": tile["id"], "n_links": n_links})


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    config: PStableLSHConfig = PStableLSHConfig(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    within: str | None = None,
) -> DataFrame:
    """Group near duplicates, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each vector.

    Two vectors are linked if their double-precision cosine similarity is at least the threshold. If ``within``
    is set, they must also share a non-null value in that column. Connected components are built from LSH
    candidates verified by exact cosine similarity, and the links in each component are then counted exactly,
    tile by tile. ``component_id`` is the smallest id in the component, and that vector is the one kept.

    Exact duplicates are linked to each other and hashed once. Vectors that are null, empty or all zero, or that
    contain a null or non-finite element, have no links. Vectors of different dimensions are never linked. Rows
    with a null id are dropped and the rest are deduplicated by id. Empty input returns no rows.
    """
    vectors = clean_vectors(
        embeddings,
        id_col,
        vector_col,
        scope=col(within).cast("string") if within else lit(""),
    )
    is_comparable = col("vector").isNotNull() & col("scope").isNotNull()
    # Two independent hashes identify a vector in its scope. Non-comparable rows also hash their id to stay distinct.
    digests = [
        xxhash64(lit(salt), "scope", "vector", when(~is_comparable, col("id")))
        for salt in (1, 2)
    ]
    vectors = materialize(vectors.withColumn("digest", struct(*digests)))
    distinct_vectors = materialize(
        vectors.groupBy("digest").agg(
            F.min("id").alias("id"),
            count("*").alias("copies"),
            any_value("scope").alias("scope"),
            any_value("vector").alias("vector"),
        )
    )
    weight = lit(1 / config.block_vectors).alias("weight")

    scoped = distinct_vectors.filter(is_comparable).select(
        "id", xxhash64("scope", size("vector")).alias("scope"), "vector"
    )
    hashed = scoped.mapInArrow(
        config.hash_batches, "id long, scope long, buckets array<long>"
    )
    bucket_members = hashed.select("id", "scope", explode("buckets").alias("bucket"))
    components = find_matching_components(
        bucket_members.select(xxhash64("scope", "bucket").alias("group"), "id", weight),
        distinct_vectors.select("id", col("vector").alias("payload")),
        config.matcher,
    )

    distinct_results = with_component(distinct_vectors, components).join(
        _count_links(distinct_vectors, components, config), "id", "left"
    )
    results = vectors.select(col("id").alias("vec_id"), "digest").join(
        distinct_results, "digest"
    )
    return results.select(
        "vec_id",
        (zeroifnull("n_links") + col("copies") - 1).alias("n_links"),
        col("component").alias("component_id"),
        (col("vec_id") == col("component")).alias("kept"),
    )


def _count_links(
    distinct_vectors: DataFrame, components: DataFrame, config: PStableLSHConfig
) -> DataFrame:
    """Return ``id`` and ``n_links`` for each component member, excluding links to its own exact duplicates."""
    roots = components.select(col("component").alias("id"), "component").distinct()
    centres = roots.join(distinct_vectors, "id").select(
        "component", col("vector").alias("centre")
    )
    members = (
        components.unionByName(roots)
        .join(distinct_vectors, "id")
        .join(centres, "component")
    )
    members = members.select(
        col("component").alias("group"), "id", "copies", "vector", "centre"
    )
    schema = members.drop("centre").withColumn("core", lit(True)).schema
    flagged_members = materialize(members.mapInArrow(config.mark_cores, schema))

    core_members = flagged_members.filter("core")
    core_sizes = aggregate_for_skew_join(
        core_members, ["group"], F.sum("copies").alias("in_core")
    )
    core_link_counts = core_members.join(core_sizes, "group").select(
        "id", (col("in_core") - col("copies")).alias("n_links")
    )
    tiles = assign_pair_tiles(
        flagged_members.withColumn("weight", lit(1 / config.block_vectors))
    )
    tile_link_counts = map_tiles(
        tiles.drop("group", "core", "weight"),
        config.count_links,
        "id long, n_links long",
    )
    return (
        tile_link_counts.unionByName(core_link_counts)
        .groupBy("id")
        .agg(F.sum("n_links").alias("n_links"))
    )


def _split_by_dimension(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dimensions = pc.list_value_length(batch["vector"])
        for dimension in dimensions.unique():
            yield from row_slices(
                batch.filter(pc.equal(dimensions, dimension)), _ROWS_PER_PROJECTION
            )
