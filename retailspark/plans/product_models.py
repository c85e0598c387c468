"""Models that predict product sales over the next three months, evaluated on the latest folds."""

from __future__ import annotations

import json
import time
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, col, desc, lit

from retailspark.functions.numeric import as_double
from retailspark.functions.rules import flag
from retailspark.models import ensembles, spark_ml
from retailspark.models.encoding import FeatureEncoder
from retailspark.models.families import ValidationSplit
from retailspark.models.margins import fit_logistic
from retailspark.models.naive_bayes import fit_naive_bayes
from retailspark.models.neighbours import NearestNeighbours
from retailspark.models.training import (
    FittedModels,
    TrainingSet,
    build_importance_table,
)
from retailspark.operators.classification_metrics import RECOMMENDATION_THRESHOLD
from retailspark.operators.folds import (
    FOLD_MONTH_COLUMNS,
    HISTORY_FEATURES,
    LABEL,
    FoldSchedule,
    in_folds,
)
from retailspark.operators.frames import create_metadata_table, union_all
from retailspark.operators.ranking import with_row_number
from retailspark.operators.regression_metrics import error_metrics
from retailspark.plans.folds import FOLD_KEY, ProductHistory
from retailspark.session import map_concurrently, materialize
from retailspark.sources.catalog import InputDirs
from retailspark.sources.reports import ReportWriter

# Default classifier hyperparameters.
FOREST_PARAMS = {"n_trees": 300, "max_depth": 12, "min_leaf": 5, "max_features": "log2"}
LOGISTIC_PARAMS = {"c": 0.3}
NAIVE_BAYES_PARAMS = {"smoothing": 1e-9}
KNN_PARAMS = {"k": 5, "weighted": True, "p": 1}

# Revenue regression models and their hyperparameters.
REVENUE_FOREST_PARAMS = {
    "n_trees": 200,
    "max_depth": 10,
    "min_leaf": 2,
    "max_features": 0.5,
}
REVENUE_BOOSTING_PARAMS = {"n_trees": 100, "learning_rate": 0.1}
REVENUE_MODELS = {
    "ridge": (spark_ml.fit_ridge, {"alpha": 1.0}),
    "random_forest": (
        partial(ensembles.fit_forest, classify=False),
        REVENUE_FOREST_PARAMS,
    ),
    "extra_trees": (
        partial(ensembles.fit_forest, classify=False, extra_random=True),
        REVENUE_FOREST_PARAMS,
    ),
    "gradient_boosting": (
        partial(ensembles.fit_boosting, classify=False),
        {**REVENUE_BOOSTING_PARAMS, "max_depth": 3},
    ),
    "hist_boosting": (
        partial(ensembles.fit_boosting, classify=False),
        {**REVENUE_BOOSTING_PARAMS, "max_depth": 4, "n_bins": 255},
    ),
}


@dataclass(frozen=True)
class LabelledFolds:
    """Materialized fold data used to build chronological train, validation and test splits."""

    rows: DataFrame
    schedule: FoldSchedule
    features: Sequence[str] = HISTORY_FEATURES
    scaled: bool = True

    @classmethod
    def of(cls, history: ProductHistory) -> LabelledFolds:
        """Build all folds with their history features and top-quartile labels."""
        return cls(history.labelled(), history.schedule)

    def unscaled(self) -> LabelledFolds:
        """Return a copy with feature scaling disabled, for interpretable models."""
        return replace(self, scaled=False)

    def training_set(self, folds: range, label: str = LABEL) -> TrainingSet:
        """Build a training set, fitting the scaling and one-hot encoding on the given folds only."""
        train_df = self.rows.filter(in_folds(folds))
        return TrainingSet.encode(
            train_df,
            FOLD_KEY,
            label,
            FeatureEncoder.fit(train_df, self.features, ["category"], self.scaled),
        )

    def test_split(self, label: str = LABEL) -> ValidationSplit:
        """Return the train/test split, using all training folds."""
        return self._split(self.schedule.train, self.schedule.test, label)

    def validation_splits(self) -> dict[int, ValidationSplit]:
        """Return a walk-forward split for each validation fold whose training set has both classes."""
        splits = map_concurrently(
            self.rows.sparkSession,
            lambda fold: self._split(
                self.schedule.before(fold), range(fold, fold + 1), LABEL
            ),
            self.schedule.validation,
        )
        return {
            fold: split
            for fold, split in zip(self.schedule.validation, splits)
            if split.train.has_both_classes
        }

    def _split(
        self, train_folds: range, holdout_folds: range, label: str
    ) -> ValidationSplit:
        train = self.training_set(train_folds, label)
        actual = col(LABEL) == 1 if label == LABEL else col(label)
        holdout = train.encoder.encode(
            self.rows.filter(in_folds(holdout_folds)), *FOLD_KEY, actual.alias("actual")
        )
        return ValidationSplit(train, materialize(holdout))


def read_folds(spark: SparkSession, inputs: InputDirs) -> LabelledFolds:
    """Build labelled folds from the input tables."""
    return LabelledFolds.of(ProductHistory.read(spark, inputs))


def product_logistic_scores(
    spark: SparkSession, inputs: InputDirs, output: str | None = None
) -> DataFrame:
    """Score the test folds with class-balanced logistic regression, and write its absolute weights."""
    train, test = read_folds(spark, inputs).test_split()
    model = fit_logistic(train, [LOGISTIC_PARAMS]) if train.has_both_classes else None
    weights = build_importance_table(train, model).orderBy("importance_rank")
    ReportWriter(spark, output, "product_logistic").write_csv(
        {"feature_weights": weights}
    )
    return _predictions(model, _with_label(test), threshold=0.5)


def product_forest_scores(spark: SparkSession, inputs: InputDirs) -> DataFrame:
    """Score the test folds with the selected random forest, and rank products within each fold."""
    train, test = read_folds(spark, inputs).test_split()
    return _with_probability_rank(
        _predictions(
            _fit_selected_forest(train), _with_label(test), RECOMMENDATION_THRESHOLD
        )
    )


def forest_feature_importance(spark: SparkSession, inputs: InputDirs) -> DataFrame:
    """Rank features by normalized impurity decrease in the selected random forest."""
    folds = read_folds(spark, inputs)
    train = folds.training_set(folds.schedule.train)
    return build_importance_table(train, _fit_selected_forest(train))


def product_naive_bayes_scores(spark: SparkSession, inputs: InputDirs) -> DataFrame:
    """Score the test folds with Gaussian naive Bayes, returning log odds."""
    train, test = read_folds(spark, inputs).test_split()
    log_odds = (
        fit_naive_bayes(train, [NAIVE_BAYES_PARAMS]).log_odds()
        if train.has_both_classes
        else lit(0.0)
    )
    scored = (
        _with_label(test)
        .filter(lit(train.has_both_classes))
        .withColumn("log_odds", log_odds)
    )
    return scored.drop("features").withColumn("predicted", flag(col("log_odds") > 0))


def product_knn_scores(spark: SparkSession, inputs: InputDirs) -> DataFrame:
    """Score the test folds with approximate k-nearest neighbours (k=5)."""
    train, test = read_folds(spark, inputs).test_split()
    model = NearestNeighbours(train, [KNN_PARAMS])
    return model.with_neighbours(
        _with_label(test).filter(lit(train.n_rows > 0))
    ).select(
        *FOLD_KEY,
        LABEL,
        array_max("nearest_1.distance").alias("neighbour_distance"),
        model.vote().alias("probability"),
    )


def next_quarter_recommendations(
    spark: SparkSession, inputs: InputDirs, output: str | None = None
) -> DataFrame:
    """Train the selected forest on all folds, and rank current products by next-quarter top-seller probability."""
    history = ProductHistory.read(spark, inputs, reused=True)
    train = LabelledFolds.of(history).training_set(history.schedule.folds)
    latest_features = history.latest_rows(
        "category", *FOLD_MONTH_COLUMNS, *HISTORY_FEATURES
    )
    latest_features = train.encoder.encode(
        latest_features, *FOLD_KEY, *FOLD_MONTH_COLUMNS, "hist_total_revenue"
    )
    ranked = _with_probability_rank(
        _predictions(
            _fit_selected_forest(train), latest_features, RECOMMENDATION_THRESHOLD
        )
    )
    recommendations = materialize(ranked.drop("fold_id"))
    ReportWriter(spark, output, "next_quarter").write_csv(
        {"recommendations": recommendations.orderBy("probability_rank")}
    )
    return recommendations


def future_revenue_regression(
    spark: SparkSession, inputs: InputDirs, output: str | None = None
) -> DataFrame:
    """Predict the next three months' revenue for the test folds with five models, and write their error metrics."""
    train, test = read_folds(spark, inputs).test_split("future_3m_revenue")

    def fit_and_score(model_name: str) -> tuple[DataFrame, tuple]:
        fit_fn, params = REVENUE_MODELS[model_name]
        fit_start = time.perf_counter()
        model = fit_fn(train, [params]) if train.n_rows else None
        fit_end = time.perf_counter()
        scored = materialize(
            _score_rows(model, test, "predicted").select(
                lit(model_name).alias("model"), "*"
            )
        )
        return scored, (
            model_name,
            json.dumps(params),
            fit_end - fit_start,
            time.perf_counter() - fit_end,
        )

    scored, run_metadata = zip(*map_concurrently(spark, fit_and_score, REVENUE_MODELS))
    predictions = union_all(scored)
    runs = create_metadata_table(
        spark,
        run_metadata,
        "model string, settings string, train_seconds double, predict_seconds double",
    )
    metrics = error_metrics(
        predictions.withColumn("actual", as_double("actual")), ["model"], "n_rows"
    )
    ReportWriter(spark, output, "future_revenue").write_csv(
        {"model_results": metrics.join(runs, "model").orderBy("mae")}
    )
    error = as_double("actual") - col("predicted")
    return predictions.withColumn("error", error).withColumnRenamed(
        "actual", "future_3m_revenue"
    )


def _fit_selected_forest(train: TrainingSet) -> FittedModels | None:
    return ensembles.fit_forest(train, [FOREST_PARAMS]) if train.n_rows else None


def _with_label(holdout: DataFrame) -> DataFrame:
    return holdout.select(*FOLD_KEY, col("actual").cast("int").alias(LABEL), "features")


def _score_rows(
    model: FittedModels | None, df: DataFrame, score_column: str
) -> DataFrame:
    """Score each row, or return an empty DataFrame if no model could be fitted."""
    if model is None:
        return df.drop("features").withColumn(score_column, lit(0.0)).filter(lit(False))
    return model.score(df).drop("trial").withColumnRenamed("score", score_column)


def _predictions(
    model: FittedModels | None, df: DataFrame, threshold: float
) -> DataFrame:
    return _score_rows(model, df, "probability").withColumn(
        "predicted", flag(col("probability") >= threshold)
    )


def _with_probability_rank(predictions: DataFrame) -> DataFrame:
    order_by = [desc("probability"), "product_id"]
    ranked = with_row_number(
        materialize(predictions), order_by, "probability_rank", ["fold_id"]
    )
    return ranked.select(*predictions.columns, "probability_rank")
