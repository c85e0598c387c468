"""Multi-start k-means and Euclidean silhouette scores. Points have ``row_id`` and ``features`` columns.

Spark ML fits one initialization of one k at a time, each taking dozens of passes, and its silhouette uses
squared distances. Here all runs for all values of k share each pass. Each run starts near its optimum because
it is first fitted to convergence on a random block of the points (Bradley and Fayyad, 1998).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from retailspark.models.passes import IterativeAggregator, matrix
from retailspark.models.training import SEED
from retailspark.session import broadcast_if_small, repartition_for_compute

START_BLOCK_ROWS = 4_096
# A run has converged when the total squared shift of its centres is within this tolerance.
CENTRE_TOLERANCE = 1e-4

# A point's mean distance to a cluster uses a sample of 1-2x this many members, or all members of a small cluster.
SILHOUETTE_SAMPLE_ROWS = 1_024
# Points are scored in sample-sized blocks up to this many blocks; beyond that, the block size grows.
SILHOUETTE_BLOCKS = 64
MAX_SILHOUETTE_BLOCK_ROWS = 262_144


def fit_kmeans(
    points: DataFrame,
    n_points: int,
    k_values: Sequence[int],
    n_starts: int,
    max_iterations: int,
) -> dict[int, np.ndarray]:
    """Fit k-means and return, for each k, the centres of the run with the lowest sum of squared distances."""
    centres_by_run = _initialize_centres(
        points, n_points, k_values, n_starts, max_iterations
    )
    costs = np.zeros(len(centres_by_run))
    active_runs = list(range(len(centres_by_run)))
    with IterativeAggregator(points.select("features")) as features:
        for _ in range(max_iterations):
            for run, sums in zip(
                list(active_runs),
                _aggregate_cluster_sums(
                    features, [centres_by_run[run] for run in active_runs]
                ),
            ):
                previous_centres, centres_by_run[run], costs[run] = (
                    centres_by_run[run],
                    _update_centres(centres_by_run[run], sums),
                    sums[:, -1].sum(),
                )
                if (
                    (centres_by_run[run] - previous_centres) ** 2
                ).sum() <= CENTRE_TOLERANCE:
                    active_runs.remove(run)
            if not active_runs:
                break
    ranked_centres = [centres_by_run[run] for run in costs.argsort(kind="stable")]
    return {
        k: next(centres for centres in ranked_centres if len(centres) == k)
        for k in k_values
    }


def nearest_centre(centres: np.ndarray) -> Column:
    """Return a column with the index of the centre nearest to ``features``."""

    def squared_distance(centre: np.ndarray) -> Column:
        diffs = [
            f"(features[{index}] - {value!r}D)"
            for index, value in enumerate(centre.tolist())
        ]
        return expr(" + ".join(f"{diff} * {diff}" for diff in diffs)).alias("distance")

    indexed_distances = [
        struct(squared_distance(centre), lit(index).alias("number"))
        for index, centre in enumerate(centres)
    ]
    return least(*indexed_distances).number


def compute_silhouette_scores(labelled: DataFrame) -> DataFrame:
    """Compute the size and mean silhouette of each ``label`` in each ``labelling``. Assumes few distinct labels.

    Every point is scored, but against a random sample of each cluster instead of all its members.
    The samples differ between blocks, so sampling errors average out. A labelling with a
    single label has null silhouettes.
    """
    cluster_sizes = broadcast_if_small(labelled.groupBy("labelling", "label").count())
    size_rows = cluster_sizes.collect()
    n_points = (
        sum(
            row["count"] for row in size_rows if row.labelling == size_rows[0].labelling
        )
        or 1
    )
    n_blocks = max(
        min(math.ceil(n_points / SILHOUETTE_SAMPLE_ROWS), SILHOUETTE_BLOCKS),
        n_points // MAX_SILHOUETTE_BLOCK_ROWS,
    )
    samples_per_cluster = greatest(floor(col("count") / SILHOUETTE_SAMPLE_ROWS), lit(1))
    query_points = labelled.withColumns(
        {"block": pmod("row_id", lit(n_blocks)), "in_panel": lit(False)}
    )
    samples = (
        labelled.join(cluster_sizes, ["labelling", "label"])
        .withColumn("panel", pmod(xxhash64("row_id"), samples_per_cluster))
        .filter(col("panel") < n_blocks)
        .withColumn(
            "block", explode(sequence("panel", lit(n_blocks - 1), samples_per_cluster))
        )
        .select(*labelled.columns, "block", lit(True).alias("in_panel"))
    )
    blocks = repartition_for_compute(
        query_points.unionByName(samples), "labelling", "block"
    ).groupBy("labelling", "block")
    sums = blocks.applyInArrow(
        _silhouette_sums,
        cluster_sizes.withColumn("total", lit(None).cast("double")).schema,
    )
    return sums.groupBy("labelling", "label").agg(
        F.sum("count").alias("n_points"),
        (F.sum("total") / F.sum("count")).alias("mean_silhouette"),
    )


def _initialize_centres(
    points: DataFrame,
    n_points: int,
    k_values: Sequence[int],
    n_starts: int,
    max_iterations: int,
) -> list[np.ndarray]:
    def fit_block(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        features = matrix(block.sort_by("row_id")["features"])
        start_id = key[0].as_py()
        rng = np.random.default_rng(SEED + start_id)
        fitted_centres = [
            _kmeans_on_block(features, k, max_iterations, rng) for k in k_values
        ]
        return pa.table(
            {
                "start": [start_id] * len(fitted_centres),
                "centres": [centres.tolist() for centres in fitted_centres],
            }
        )

    n_blocks = max(1, n_points // START_BLOCK_ROWS)
    block_id = pmod("row_id", lit(n_blocks))
    start_ids = sequence(block_id, lit(n_starts - 1), lit(n_blocks))
    blocks = repartition_for_compute(
        points.filter(block_id < n_starts).withColumn("start", explode(start_ids)),
        "start",
        n_groups=n_starts,
    )
    runs = blocks.groupBy("start").applyInArrow(
        fit_block, "start bigint, centres array<array<double>>"
    )
    return [np.array(run.centres) for run in sorted(runs.collect())]


def _kmeans_on_block(
    features: np.ndarray, k: int, max_iterations: int, rng: np.random.Generator
) -> np.ndarray:
    centres = features[[rng.integers(len(features))]]
    while len(centres) < k:
        distances = _squared_distances(features, centres).min(axis=1) + 1e-12
        centres = np.vstack(
            [centres, rng.choice(features, p=distances / distances.sum())]
        )
    for _ in range(max_iterations):
        previous_centres = centres
        centres = _update_centres(centres, _cluster_sums(features, centres))
        if np.array_equal(previous_centres, centres):
            break
    return centres


def _aggregate_cluster_sums(
    features: IterativeAggregator, centres_by_run: Sequence[np.ndarray]
) -> list[np.ndarray]:
    def compute_batch_sums(batch: pa.RecordBatch) -> np.ndarray:
        return np.vstack(
            [
                _cluster_sums(matrix(batch["features"]), centres)
                for centres in centres_by_run
            ]
        )

    ends = np.cumsum([len(centres) for centres in centres_by_run])
    return np.split(features.sum(compute_batch_sums).reshape(ends[-1], -1), ends[:-1])


def _cluster_sums(features: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the feature sums, count and sum of squared distances of the points nearest to each centre."""
    distances = _squared_distances(features, centres)
    assignments = np.eye(len(centres))[distances.argmin(axis=1)]
    return np.column_stack(
        [
            assignments.T @ features,
            assignments.sum(axis=0),
            (assignments * distances).sum(axis=0),
        ]
    )


def _update_centres(centres: np.ndarray, sums: np.ndarray) -> np.ndarray:
    counts = sums[:, -2:-1]
    return np.where(counts > 0, sums[:, :-2] / counts.clip(min=1), centres)


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    distances = left @ (-2 * right.T)
    distances += np.einsum("ij,ij->i", left, left)[:, None]
    distances += np.einsum("ij,ij->i", right, right)
    # Zero out the residual distance that rounding error leaves between identical points.
    return np.where(distances > 1e-12, distances, 0.0)


def _silhouette_sums(rows: pa.Table) -> pa.Table:
    is_sample = rows["in_panel"].to_numpy()
    block = rows.filter(~is_sample)
    samples = rows.filter(is_sample)
    labels = samples["label"].unique().to_pylist()
    scores = pa.nulls(block.num_rows, pa.float64())
    if len(labels) > 1 and block.num_rows:
        chunks = np.array_split(
            matrix(block["features"]), math.ceil(block.num_rows / 64)
        )
        point_labels = block["label"].to_numpy()
        intra_distances = np.zeros(block.num_rows)
        inter_distances = np.full(block.num_rows, np.inf)
        for label in labels:
            sample = samples.filter(samples["label"].to_numpy() == label)
            sample_features = matrix(sample["features"])
            distance_sums = np.concatenate(
                [
                    np.sqrt(_squared_distances(chunk, sample_features)).sum(axis=1)
                    for chunk in chunks
                ]
            )
            n_others = sample.num_rows - np.isin(
                block["row_id"].to_numpy(), sample["row_id"].to_numpy()
            )
            mean_distances = np.divide(
                distance_sums,
                n_others,
                out=np.full(len(distance_sums), np.nan),
                where=n_others > 0,
            )
            intra_distances = np.where(
                point_labels == label, mean_distances, intra_distances
            )
            inter_distances = np.where(
                point_labels == label,
                inter_distances,
                np.minimum(inter_distances, mean_distances),
            )
        scale = np.maximum(intra_distances, inter_distances)
        scores = pa.array(
            np.divide(
                inter_distances - intra_distances,
                scale,
                out=np.zeros(len(scale)),
                where=scale > 0,
            )
        )
    by_label = block.append_column("value", scores).group_by(
        ["labelling", "label"], use_threads=False
    )
    sums = by_label.aggregate([([], "count_all"), ("value", "sum")])
    return sums.rename_columns({"count_all": "count", "value_sum": "total"})
