"""Streaming jobs that join orders to deliveries and score new orders for delay risk."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from retailspark.functions.dates import minutes_between
from retailspark.functions.rules import delayed_flag, score_level
from retailspark.models.encoding import FeatureEncoder
from retailspark.models.margins import LinearClassifiers, fit_logistic
from retailspark.operators.classification_metrics import level_cutoffs
from retailspark.operators.orders import (
    build_raw_delivery_features,
    compute_feature_medians,
    impute_features,
)
from retailspark.plans import delivery
from retailspark.session import resolve_output_dir
from retailspark.sources import files
from retailspark.sources.catalog import Catalog, InputDirs
from retailspark.streaming.runner import (
    MicroBatch,
    append_rows,
    deduplicate_stream,
    for_each_batch,
)

_SCORED_SCHEMA = """
    order_id bigint, delayed int, delay_risk_score double, delay_risk_level string,
    high_cutoff double, medium_cutoff double
"""


@dataclass(frozen=True)
class DelayRiskModel:
    """Fitted preprocessing and model parameters, frozen so that scores do not depend on when an order arrives."""

    medians: dict[str, float]
    encoder: FeatureEncoder
    coefficients: list[float]
    cutoffs: dict[str, float | None]

    @classmethod
    def fit(cls, features_df: DataFrame) -> DelayRiskModel:
        """Fit a class-balanced logistic regression on all orders. With only one class, every order scores 0.5."""
        medians = compute_feature_medians(features_df)
        train = delivery.encode_orders(impute_features(features_df, medians))
        fallback_classifier = LinearClassifiers(
            train.encoder.n_numbers, [[0.0] * (train.n_features + 1)]
        )
        classifier = (
            fit_logistic(train, [{"c": 1.0}])
            if train.has_both_classes
            else fallback_classifier
        )
        cutoffs = level_cutoffs(classifier.score(train.rows), "score")
        return cls(
            medians,
            train.encoder,
            list(map(float, classifier.coefficients[0])),
            cutoffs,
        )

    @classmethod
    def load_or_fit(cls, catalog: Catalog, model_dir: str) -> DelayRiskModel:
        """Load the model from ``model_dir``. On the first run, fit it on the existing orders and save it."""
        spark = catalog.spark
        path = f"{model_dir}/model.json"
        success_marker = f"{model_dir}/_SUCCESS"
        if not files.exists(spark, success_marker):
            files.write_metadata_file(
                spark,
                path,
                json.dumps(asdict(cls.fit(delivery.read_inputs(catalog))), indent=2),
            )
            files.write_metadata_file(spark, success_marker, "")
        model_params = json.loads(files.read_metadata_file(spark, path))
        return cls(
            **model_params
            | {"encoder": FeatureEncoder.from_dict(model_params["encoder"])}
        )

    def score(self, features_df: DataFrame) -> DataFrame:
        """Compute each order's delay risk score and level from its raw (unimputed) delivery features."""
        encoded_df = self.encoder.encode(
            impute_features(features_df, self.medians), "order_id", "delayed"
        )
        classifier = LinearClassifiers(self.encoder.n_numbers, [self.coefficients])
        cutoffs = {
            name: lit(value).cast("double") for name, value in self.cutoffs.items()
        }
        return (
            encoded_df.withColumn("delay_risk_score", classifier.probability())
            .withColumn(
                "delay_risk_level", score_level(col("delay_risk_score"), **cutoffs)
            )
            .withColumns(cutoffs)
            .drop("features")
        )


def stream_order_deliveries(
    spark: SparkSession,
    inputs: InputDirs,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Join the order and delivery streams into a table of delivered orders. Either side may arrive first."""
    catalog = Catalog(spark, inputs, ["shop_orders", "deliveries"])
    orders_df = catalog.stream("shop_orders", files_per_batch).select(
        "order_id",
        "store_id",
        "order_date",
        minutes_between("order_date", "promised_delivery_time").alias(
            "promised_minutes"
        ),
        delayed_flag().alias("delayed"),
    )
    deliveries_df = catalog.stream("deliveries", files_per_batch).select(
        "order_id",
        "distance_km",
        col("delivery_time_minutes").alias("lateness_minutes"),
    )
    joined_df = deduplicate_stream(orders_df, "order_id").join(
        deduplicate_stream(deliveries_df, "order_id"), "order_id"
    )
    columns = (
        "order_id",
        "store_id",
        "order_date",
        "promised_minutes",
        "distance_km",
        "lateness_minutes",
        "delayed",
    )
    return append_rows(
        joined_df.select(*columns),
        resolve_output_dir(spark, output, "order_deliveries"),
        "delivered_orders",
    )


def stream_delay_risk_scores(
    spark: SparkSession,
    inputs: InputDirs,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score each incoming order for late-delivery risk using a pretrained model and fixed cutoffs."""
    catalog = Catalog(spark, inputs, delivery.DELIVERY_TABLES)
    output_dir = resolve_output_dir(spark, output, "delay_risk_scores")
    model = DelayRiskModel.load_or_fit(catalog, f"{output_dir}/model")
    table_path = f"{output_dir}/scored_orders"
    files.make_directory(spark, table_path)

    def score_batch(batch: MicroBatch) -> None:
        items_df = batch.narrow(catalog["order_items"])
        deliveries_df = batch.narrow(catalog["deliveries"])
        features_df = build_raw_delivery_features(
            batch.rows,
            items_df,
            catalog["products"],
            catalog["customer_profiles"],
            deliveries_df,
        )
        # Each batch overwrites its own partition, which makes replays idempotent.
        model.score(features_df).write.mode("overwrite").parquet(
            f"{table_path}/batch={batch.number}"
        )

    for_each_batch(
        deduplicate_stream(catalog.stream("shop_orders", files_per_batch), "order_id"),
        output_dir,
        score_batch,
    )
    return spark.read.schema(_SCORED_SCHEMA).parquet(table_path).drop("batch")
