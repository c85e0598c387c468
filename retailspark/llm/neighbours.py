"""Approximate nearest neighbour search using a random-projection forest with exact reranking.

The trees are built on a bounded sample, and every row is assigned to one leaf per tree. A query traverses
all trees through one priority queue and probes the highest-priority leaves, where exact distances are
computed. The number of probes needed depends on the data, so it is calibrated: a bounded sample of
queries is answered by brute force, and the probe count is chosen to meet the target recall on that sample.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    dense_rank,
    explode,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from retailspark.llm.arrays import concat_ranges, run_offsets
from retailspark.llm.batches import BUFFER_ROWS, coalesce_batches, map_tiles, row_slices
from retailspark.llm.projection_forest import ProjectionForest, build_projection_forest
from retailspark.llm.vectors import clean_vectors, to_matrix
from retailspark.session import materialize

log = logging.getLogger(__name__)

MAX_DIMENSIONS_IN_USE = 16

_CANDIDATE_SCHEMA = "query_id long, vec_id long, score double"
_RANKED_SCHEMA = "query_id long, rank int, vec_id long, score double"
_MIN_SAMPLE_PER_LEAF = 4
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class ForestSearchConfig:
    """Index parameters and target recall for the search.

    The trees are built on at most ``max_sample_values`` vector components, which also bounds their size;
    leaves exceed ``leaf_size`` once that sample cannot be split further. At most ``n_recall_queries`` queries
    are answered by brute force. ``block_rows`` limits the rows and the queries that a task holds in memory.
    """

    n_trees: int = 12
    leaf_size: int = 256
    target_recall: float = 0.97
    max_sample_values: int = 1 << 22
    n_recall_queries: int = 256
    block_rows: int = 1024
    seed: int = 0


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 10,
    config: ForestSearchConfig = ForestSearchConfig(),
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return each query's ``k`` approximate nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The score is the Euclidean distance in double precision; ties go to the smaller id. A query never matches
    the row with its own id, and returns all other rows if there are fewer than ``k``. Vectors that are null, empty
    or zero, or have a null or non-finite component, are excluded, and only vectors of equal length are
    compared. Rows with a null id are dropped, and the rest are deduplicated by id. If either input is
    empty, the result is empty.
    """
    rows, valid_queries = (
        materialize(clean_vectors(table, key, vector).dropna())
        for table in (embeddings, queries)
    )
    length = size("vector").alias("length")
    length_counts = (
        rows.groupBy(length)
        .count()
        .join(valid_queries.select(length).distinct(), "length")
    )
    length_counts = length_counts.limit(MAX_DIMENSIONS_IN_USE + 1).collect()
    if len(length_counts) > MAX_DIMENSIONS_IN_USE:
        raise ValueError(
            f"The queries have more than {MAX_DIMENSIONS_IN_USE} different lengths."
        )
    results = [
        _approximate_neighbours(
            rows.filter(length == dimensions),
            valid_queries.filter(length == dimensions),
            n_rows,
            dimensions,
            k,
            config,
        )
        for dimensions, n_rows in length_counts
    ]
    return (
        reduce(DataFrame.unionByName, results)
        if results
        else rows.sparkSession.createDataFrame([], _RANKED_SCHEMA)
    )


def exact_neighbours(
    rows: DataFrame, queries: pa.RecordBatch, k: int, block_rows: int = 1024
) -> DataFrame:
    """Find exact neighbours for a bounded batch of queries in one pass. Both inputs need ``id`` and ``vector``."""

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (block for batch in batches for block in row_slices(batch, block_rows))
        return map(
            partial(_select_top_k, k),
            coalesce_batches(
                (_rerank(k, block, queries) for block in blocks), BUFFER_ROWS
            ),
        )

    return _rank_neighbours(rows.mapInArrow(scan_partition, _CANDIDATE_SCHEMA), k)


def _approximate_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    n_rows: int,
    dimensions: int,
    k: int,
    config: ForestSearchConfig,
) -> DataFrame:
    sample = to_matrix(
        _sample_by_hash(rows, n_rows, max(1, config.max_sample_values // dimensions))[
            "vector"
        ]
    )
    depth = max(
        0,
        min(
            round(math.log2(n_rows / config.leaf_size)),
            int(math.log2(len(sample) / _MIN_SAMPLE_PER_LEAF)),
        ),
    )
    forest = build_projection_forest(sample, config.n_trees, depth, config.seed)
    broadcast_forest = rows.sparkSession.sparkContext.broadcast(tuple(forest))

    assigned_leaves = _assign_leaves(
        lambda points: list(ProjectionForest(*broadcast_forest.value).leaves_of(points))
    )
    index = materialize(rows.withColumn("leaves", assigned_leaves))
    rows_per_leaf = _count_rows_per_leaf(index, forest.n_leaves)
    n_probes = _estimate_probe_count(rows, index, queries, forest, k, config)

    def select_probe_leaves(point: np.ndarray) -> list[int]:
        """Select the top ``n_probes`` leaves, adding more until one tree is guaranteed to supply ``k`` other rows."""
        ranked_leaves = ProjectionForest(*broadcast_forest.value).nearest_leaves(point)
        leaves = list(islice(ranked_leaves, n_probes))
        candidates_per_tree = np.bincount(
            np.right_shift(leaves, depth), rows_per_leaf[leaves], config.n_trees
        )
        while candidates_per_tree.max() < min(k + 1, n_rows):
            leaves.append(next(ranked_leaves))
            candidates_per_tree[leaves[-1] >> depth] += rows_per_leaf[leaves[-1]]
        return [leaf for leaf in leaves if rows_per_leaf[leaf]]

    probes = materialize(
        queries.withColumn(
            "leaves",
            _assign_leaves(
                lambda points: [select_probe_leaves(point) for point in points]
            ),
        )
    )
    tiles = _build_leaf_tiles(
        index,
        probes,
        rows_per_leaf,
        _count_rows_per_leaf(probes, len(rows_per_leaf)),
        config.block_rows,
    )

    def rerank_tile(tile: pa.RecordBatch) -> pa.RecordBatch:
        return _rerank(
            k, tile.filter(pc.invert(tile["is_query"])), tile.filter(tile["is_query"])
        )

    return _rank_neighbours(
        map_tiles(tiles, rerank_tile, _CANDIDATE_SCHEMA, partial(_select_top_k, k)), k
    )


def _sample_by_hash(rows: DataFrame, n_rows: int, limit: int) -> pa.RecordBatch:
    """Sample up to ``limit`` rows with the lowest id hashes, filtering out most rows before the sort."""
    sample_key = pmod(xxhash64("id"), lit(n_rows))
    sample = (
        rows.filter(sample_key < 2 * limit + 50).orderBy(sample_key, "id").limit(limit)
    )
    return sample.toArrow().combine_chunks().to_batches()[0]


def _assign_leaves(find_leaves: Callable[[np.ndarray], list]) -> Column:
    def apply(vectors: pa.Array) -> pa.Array:
        return pa.array(find_leaves(to_matrix(vectors)), pa.list_(pa.int32()))

    return arrow_udf(apply, "array<int>")("vector")


def _count_rows_per_leaf(leaf_assignments: DataFrame, n_leaves: int) -> np.ndarray:
    leaf_counts = (
        leaf_assignments.select(explode("leaves").alias("leaf"))
        .groupBy("leaf")
        .count()
        .toArrow()
    )
    return np.bincount(
        leaf_counts["leaf"].to_numpy(), leaf_counts["count"].to_numpy(), n_leaves
    )


def _estimate_probe_count(
    rows: DataFrame,
    index: DataFrame,
    queries: DataFrame,
    forest: ProjectionForest,
    k: int,
    config: ForestSearchConfig,
) -> int:
    """Estimate how many leaves to probe to reach the target recall, using a sample of queries."""
    query_sample = _sample_by_hash(queries, queries.count(), config.n_recall_queries)
    ground_truth = exact_neighbours(rows, query_sample, k, config.block_rows)
    neighbour_leaves = (
        index.join(broadcast(ground_truth), col("id") == col("vec_id"))
        .select("query_id", "leaves")
        .toArrow()
    )
    required_probes = []
    for query_id, point in zip(query_sample["id"], to_matrix(query_sample["vector"])):
        remaining = [
            set(leaves)
            for leaves in neighbour_leaves["leaves"]
            .filter(pc.equal(neighbour_leaves["query_id"], query_id))
            .to_pylist()
        ]
        for n_visited, leaf in enumerate(forest.nearest_leaves(point), 1):
            required_probes += [n_visited for leaves in remaining if leaf in leaves]
            if not (
                remaining := [leaves for leaves in remaining if leaf not in leaves]
            ):
                break
    if not required_probes:
        return config.n_trees
    # Add a margin of two standard errors in case the other queries are harder than the sampled ones.
    standard_error = math.sqrt(
        config.target_recall * (1 - config.target_recall) / len(required_probes)
    )
    quantile = min(1, config.target_recall + 2 * standard_error)
    n_probes = max(
        config.n_trees, int(np.quantile(required_probes, quantile, method="higher"))
    )
    recall = np.mean(np.array(required_probes) <= n_probes)
    log.info(
        "Visiting %d of %d leaves; recall of %d queries: %.3f.",
        n_probes,
        forest.n_leaves,
        len(query_sample),
        recall,
    )
    return n_probes


def _build_leaf_tiles(
    index: DataFrame,
    probes: DataFrame,
    rows_per_leaf: np.ndarray,
    queries_per_leaf: np.ndarray,
    block_rows: int,
) -> DataFrame:
    """Split each probed leaf's rows and queries into blocks, and build one tile per (row block, query block) pair."""
    probed_leaves = np.flatnonzero(queries_per_leaf)
    row_blocks, query_blocks = np.ceil(
        np.stack([rows_per_leaf, queries_per_leaf])[:, probed_leaves] / block_rows
    ).astype(int)
    block_counts = pa.table(
        {"leaf": probed_leaves, "row_blocks": row_blocks, "query_blocks": query_blocks}
    )
    # There is one row per leaf, so the broadcast is bounded by the size of the forest.
    layout = broadcast(index.sparkSession.createDataFrame(block_counts))

    def assign_tiles(
        leaf_assignments: DataFrame, salt_col: str, replica_col: str
    ) -> DataFrame:
        return (
            leaf_assignments.select("id", "vector", explode("leaves").alias("leaf"))
            .join(layout, "leaf")
            .withColumn(salt_col, pmod(xxhash64("id", "leaf"), col(f"{salt_col}s")))
            .withColumn(
                replica_col, explode(sequence(lit(0), col(f"{replica_col}s") - 1))
            )
            .select(
                xxhash64("leaf", "row_block", "query_block").alias("tile"),
                "id",
                "vector",
            )
            .withColumn("is_query", lit(leaf_assignments is probes))
        )

    return assign_tiles(index, "row_block", "query_block").unionByName(
        assign_tiles(probes, "query_block", "row_block")
    )


def _rerank(k: int, rows: pa.RecordBatch, queries: pa.RecordBatch) -> pa.RecordBatch:
    """Return each query's ``k`` nearest rows, shortlisting with a matrix product and then computing exact distances."""
    candidates = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(rows) and len(queries):
        ids = rows["id"].to_numpy()
        query_ids = queries["id"].to_numpy()
        points = to_matrix(rows["vector"])
        query_points = to_matrix(queries["vector"])
        squared_norms = np.square(points).sum(axis=1)
        is_not_self = ids != query_ids[:, None]
        approx_scores = np.where(
            is_not_self, squared_norms - 2 * query_points @ points.T, np.inf
        )
        kth = min(k, len(ids)) - 1
        tolerance = _ROUNDING_TOLERANCE * (
            squared_norms.max() + np.square(query_points).sum(axis=1)
        )
        all_query_idx, all_row_idx = np.nonzero(
            is_not_self
            & ~(
                approx_scores
                > (np.partition(approx_scores, kth)[:, kth] + tolerance)[:, None]
            )
        )
        for start in range(0, len(all_row_idx), BUFFER_ROWS // 8):
            query_idx = all_query_idx[start : start + BUFFER_ROWS // 8]
            row_idx = all_row_idx[start : start + BUFFER_ROWS // 8]
            candidates.append(
                (
                    query_ids[query_idx],
                    ids[row_idx],
                    np.linalg.norm(points[row_idx] - query_points[query_idx], axis=1),
                )
            )
    return _select_top_k(
        k,
        pa.record_batch(
            list(map(np.concatenate, zip(*candidates))), ["query_id", "vec_id", "score"]
        ),
    )


def _select_top_k(k: int, found: pa.RecordBatch) -> pa.RecordBatch:
    query_ids, ids, scores = (column.to_numpy() for column in found.columns)
    order = np.lexsort([ids, scores, query_ids])
    order = order[
        np.union1d(run_offsets(query_ids[order]), run_offsets(ids[order]))[:-1]
    ]
    return found.take(
        order[concat_ranges(0, np.diff(run_offsets(query_ids[order]))) < k]
    )


def _rank_neighbours(found: DataFrame, k: int) -> DataFrame:
    # A candidate returned by several trees has the same score each time, so its duplicates share a dense rank.
    rank = dense_rank().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return (
        found.select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
        .distinct()
    )
