"""Tests for product clustering, silhouette scores and the decision jobs."""

import numpy as np
import pytest

from retailspark.jobs import decisions
from retailspark.models import clustering
from retailspark.operators.frames import create_metadata_table
from retailspark.plans import clusters
from retailspark.plans.inventory_sql import INVENTORY_DECISIONS
from retailspark.plans.portfolio_sql import PORTFOLIO_DECISIONS
from tests import brute_force, datasets
from tests.support import spark_to_pandas, read_report, sql_to_pandas

JOBS = [
    (decisions.portfolio_decision_job, PORTFOLIO_DECISIONS, "discount_rate"),
    (decisions.inventory_decision_job, INVENTORY_DECISIONS, "damage_rate"),
]


def load_clustering_features(query, input_dir, rate_column="discount_rate"):
    products = sql_to_pandas(query, input_dir).sort_values(
        "product_id", ignore_index=True
    )
    log_features = np.log1p(
        products[["total_quantity_sold", "total_revenue", "estimated_profit"]].clip(
            lower=0
        )
    )
    raw_features = products[
        [
            rate_column,
            "demand_cv",
            "priority_score",
            "shelf_life_days",
            "margin_percentage",
        ]
    ]
    return products, brute_force.standardize(np.hstack([log_features, raw_features]))[0]


def assert_valid_clusters(result, features):
    centroids = np.array(
        [
            features[result.kmeans_cluster == label].mean(axis=0)
            for label in sorted(set(result.kmeans_cluster))
        ]
    )
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        == result.kmeans_cluster
    ).mean() >= 0.99
    priorities = result.groupby("cluster_priority_rank").priority_score.mean()
    assert (
        list(priorities.index) == list(range(1, len(centroids) + 1))
        and priorities.is_monotonic_decreasing
    )


def test_product_clusters(spark, medium, tmp_path, monkeypatch):
    monkeypatch.setattr(clustering, "START_BLOCK_ROWS", 1_000)
    result = spark_to_pandas(
        clusters.product_clusters(spark, medium, str(tmp_path)), "product_id"
    )
    _, features = load_clustering_features(PORTFOLIO_DECISIONS, medium)
    assert_valid_clusters(result, features)
    expected_score = brute_force.silhouette_values(
        features, result.kmeans_cluster
    ).mean()
    scores = read_report(tmp_path, "silhouette_scores").set_index("k").silhouette_score
    assert list(scores.index) == [3, 4, 5, 6] and set(result.k) == {
        scores.idxmax()
    } == {result.kmeans_cluster.nunique()}
    np.testing.assert_allclose(result.silhouette_score, expected_score, atol=0.01)
    assert read_report(tmp_path, "cluster_profile").n_products.sum() == len(result)


def test_abc_silhouette(spark, medium):
    result = spark_to_pandas(clusters.abc_class_silhouette(spark, medium), "abc_class")
    products, features = load_clustering_features(PORTFOLIO_DECISIONS, medium)
    expected = products.assign(
        value=brute_force.silhouette_values(features, products.abc_class.map(ord))
    )
    assert list(result.n_products) == list(expected.groupby("abc_class").size())
    np.testing.assert_allclose(
        result.mean_silhouette, expected.groupby("abc_class").value.mean(), atol=0.01
    )


def test_silhouette_handles_singletons_identical_points_and_single_cluster(spark):
    labellings = {
        "lone": zip([0.0, 1, 5], "aab"),
        "equal": zip([2.0] * 4, "aabb"),
        "single": zip([0.0, 1], "aa"),
    }
    rows = [
        (row_id, [x], name, label)
        for name, points in labellings.items()
        for row_id, (x, label) in enumerate(points)
    ]
    labelled_df = create_metadata_table(
        spark,
        rows,
        "row_id bigint, features array<double>, labelling string, label string",
    )
    assert {
        (row.labelling, row.label): row.mean_silhouette
        for row in clustering.compute_silhouette_scores(labelled_df).collect()
    } == {
        ("lone", "a"): pytest.approx((4 / 5 + 3 / 4) / 2),
        ("lone", "b"): 0.0,
        ("equal", "a"): 0.0,
        ("equal", "b"): 0.0,
        ("single", "a"): None,
    }


def test_two_products_get_decisions_but_no_clusters(spark, tmp_path):
    inputs = datasets.write_tables(
        tmp_path, products=[{"product_id": i} for i in range(2)]
    )
    decision_rows = decisions.portfolio_decision_job(spark, inputs).collect()
    assert [
        (row.abc_class, row.xyz_class, row.kmeans_cluster) for row in decision_rows
    ] == [("C", "Z", None)] * 2


def test_three_products_get_three_clusters(spark, tmp_path):
    products = [{"product_id": i, "shelf_life_days": i} for i in range(3)]
    inputs = datasets.write_tables(tmp_path, products=products)
    decision_rows = sorted(decisions.portfolio_decision_job(spark, inputs).collect())
    assert sorted(row.kmeans_cluster for row in decision_rows) == [0, 1, 2]
    assert [row.cluster_priority_rank for row in decision_rows] == [1, 2, 3]
