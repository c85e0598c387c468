"""K-means clustering of products by business metrics."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    explode,
    lit,
    map_from_arrays,
    row_number,
    xxhash64,
)

from retailspark.functions.numeric import divide_or_zero
from retailspark.models.clustering import (
    fit_kmeans,
    nearest_centre,
    compute_silhouette_scores,
)
from retailspark.models.encoding import StandardScaler
from retailspark.operators.segments import with_abc_class
from retailspark.operators.summaries import summarize_products
from retailspark.plans.portfolio import read_scored_portfolio
from retailspark.session import materialize
from retailspark.sources.catalog import InputDirs
from retailspark.sources.reports import ReportWriter

CLUSTER_COUNTS = (3, 4, 5, 6)
SHARED_FEATURES = (
    "log_quantity",
    "log_revenue",
    "log_profit",
    "demand_cv",
    "priority_score",
    "shelf_life_days",
    "margin_percentage",
)
PROFILE_MEANS = (
    "avg_priority_score",
    "avg_revenue",
    "avg_quantity_sold",
    "avg_profit",
    "avg_demand_cv",
    "avg_margin",
    "avg_shelf_life_days",
)


class ClusterSettings(NamedTuple):
    """The rate column used as the eighth feature, and the k-means initialization count and iteration limit."""

    rate: str
    n_starts: int
    max_iterations: int


PORTFOLIO_CLUSTERS = ClusterSettings("discount_rate", n_starts=10, max_iterations=300)
INVENTORY_CLUSTERS = ClusterSettings("damage_rate", n_starts=5, max_iterations=100)


class Clusters(NamedTuple):
    """Clustering results: product assignments, the silhouette score per k, and the cluster profile for the best k."""

    members: DataFrame
    scores: DataFrame
    profile: DataFrame

    def report_tables(self) -> dict[str, DataFrame]:
        """Return the silhouette scores and cluster profile, sorted for reporting."""
        return {
            "silhouette_scores": self.scores.orderBy("k"),
            "cluster_profile": self.profile.orderBy("cluster_priority_rank"),
        }


def cluster_products(
    scored_products: DataFrame, settings: ClusterSettings, min_products: int = 4
) -> Clusters:
    """Fit k-means for each k, select the k with the best silhouette score and rank its clusters by priority.

    With fewer than ``min_products`` products, all three tables are empty. With up to four, only the smallest k is tried.
    """
    features_df = _with_scaled_features(scored_products, settings.rate)
    points = materialize(features_df.select("row_id", "features"))
    n_products = points.count()
    k_values = [
        k
        for k in CLUSTER_COUNTS
        if k <= max(n_products - 1, CLUSTER_COUNTS[0]) and n_products >= min_products
    ]
    centres = (
        fit_kmeans(
            points, n_products, k_values, settings.n_starts, settings.max_iterations
        )
        if k_values
        else {}
    )
    cluster_by_k = map_from_arrays(
        lit(k_values), array(*[nearest_centre(centres[k]) for k in k_values])
    )
    cluster_by_k = cluster_by_k.cast("map<int, int>")

    cluster_scores = compute_silhouette_scores(
        materialize(
            points.select("*", explode(cluster_by_k).alias("labelling", "label"))
        )
    )
    weighted_mean = divide_or_zero(
        F.sum(col("n_points") * col("mean_silhouette")), F.sum("n_points")
    )
    scores = materialize(
        cluster_scores.groupBy(col("labelling").alias("k")).agg(
            weighted_mean.alias("silhouette_score")
        )
    )
    best_k, best_score = scores.orderBy(desc("silhouette_score"), "k").first() or (
        0,
        0.0,
    )

    cluster = nearest_centre(centres[best_k]) if best_k else lit(0)
    cluster_columns = {
        "k": lit(best_k),
        "silhouette_score": lit(best_score),
        "kmeans_cluster": cluster,
    }
    assignments = features_df.filter(lit(best_k > 0)).withColumns(cluster_columns)
    summary = summarize_products(
        assignments, ["k", "kmeans_cluster"], [*PROFILE_MEANS, f"avg_{settings.rate}"]
    )
    priority_window = Window.partitionBy("k").orderBy(
        desc("avg_priority_score"), "kmeans_cluster"
    )
    profile = materialize(summary).withColumn(
        "cluster_priority_rank", row_number().over(priority_window)
    )
    # The profile has at most six rows, so it is safe to broadcast.
    ranked = assignments.join(
        broadcast(profile.select("kmeans_cluster", "cluster_priority_rank")),
        "kmeans_cluster",
    )
    return Clusters(
        ranked.select(
            "product_id", "priority_score", *cluster_columns, "cluster_priority_rank"
        ),
        scores,
        profile,
    )


def product_clusters(
    spark: SparkSession, inputs: InputDirs, output: str | None = None
) -> DataFrame:
    """Cluster products by business metrics, selecting the number of clusters by silhouette score."""
    clusters = cluster_products(
        read_scored_portfolio(spark, inputs), PORTFOLIO_CLUSTERS
    )
    ReportWriter(spark, output, "product_clusters").write_csv(clusters.report_tables())
    return clusters.members


def abc_class_silhouette(spark: SparkSession, inputs: InputDirs) -> DataFrame:
    """Compute each ABC class's silhouette score in the clustering feature space, as a baseline for k-means."""
    points = _with_scaled_features(
        read_scored_portfolio(spark, inputs), PORTFOLIO_CLUSTERS.rate
    )
    classified = with_abc_class(
        points.select("product_id", "total_revenue", "row_id", "features")
    )
    labelled = classified.select(
        "row_id",
        "features",
        lit("abc").alias("labelling"),
        col("abc_class").alias("label"),
    )
    return compute_silhouette_scores(materialize(labelled)).select(
        col("label").alias("abc_class"),
        col("n_points").alias("n_products"),
        "mean_silhouette",
    )


def _with_scaled_features(scored_products: DataFrame, rate_col: str) -> DataFrame:
    scaler = StandardScaler.fit(scored_products, [*SHARED_FEATURES, rate_col])
    return scored_products.withColumns(
        {"row_id": xxhash64("product_id"), "features": array(*scaler.columns())}
    )
