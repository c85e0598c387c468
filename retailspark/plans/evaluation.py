"""Evaluation queries for the held-out predictions in the ``scored_cases`` input table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
    rank,
)

from retailspark.functions.numeric import divide_or_zero
from retailspark.operators import classification_metrics as metrics
from retailspark.operators.classification_metrics import RECOMMENDATION_THRESHOLD
from retailspark.operators.folds import TEST_FOLDS
from retailspark.session import materialize
from retailspark.sources.catalog import Catalog, InputDirs
from retailspark.sources.reports import ReportWriter

MODEL_KEYS = ("model",)
MODEL_FOLD_KEYS = ("model", "fold_id")
TIE_BREAKERS = ("fold_id", "case_id")


def read_cases(
    spark: SparkSession, inputs: InputDirs, *extra_columns: str
) -> DataFrame:
    """Read deduplicated cases with a non-null label and score, including ``extra_columns``."""
    scored_cases = Catalog(spark, inputs)["scored_cases"]
    valid_cases = scored_cases.filter(
        col("actual").isNotNull() & col("probability").isNotNull()
    )
    return valid_cases.select(
        *MODEL_KEYS, *TIE_BREAKERS, "actual", "probability", *extra_columns
    ).distinct()


def classification_metrics(spark: SparkSession, inputs: InputDirs) -> DataFrame:
    """Compute each model's confusion matrix and classification metrics at threshold 0.5, plus its Brier score."""
    return metrics.threshold_metrics(read_cases(spark, inputs), MODEL_KEYS)


def classification_report(spark: SparkSession, inputs: InputDirs) -> DataFrame:
    """Compute per-class precision, recall, F1 and support for each model at threshold 0.5."""
    return metrics.per_class_report(classification_metrics(spark, inputs), MODEL_KEYS)


def roc_auc_average_precision(spark: SparkSession, inputs: InputDirs) -> DataFrame:
    """Compute exact ROC-AUC and average precision for each model, accounting for tied scores."""
    return metrics.ranking_metrics(read_cases(spark, inputs), MODEL_KEYS)


def roc_pr_curves(spark: SparkSession, inputs: InputDirs) -> DataFrame:
    """Return all points on each model's ROC and precision-recall curves."""
    return metrics.curve_points(read_cases(spark, inputs), MODEL_KEYS)


def top_fraction_lift(spark: SparkSession, inputs: InputDirs) -> DataFrame:
    """Compute precision, recall and lift for each model's top-k cases by score."""
    return metrics.lift_at_cutoffs(read_cases(spark, inputs), MODEL_KEYS, TIE_BREAKERS)


def threshold_sweep(spark: SparkSession, inputs: InputDirs) -> DataFrame:
    """Evaluate thresholds from 0.10 to 0.90 for each model and fold, and flag the best by F1."""
    return metrics.sweep_thresholds(read_cases(spark, inputs), MODEL_FOLD_KEYS).drop(
        "tn"
    )


def threshold_model_selection(spark: SparkSession, inputs: InputDirs) -> DataFrame:
    """Tune each model's threshold on the fold preceding the three test folds, then flag the best model by test F1."""
    sweep = materialize(
        metrics.sweep_thresholds(read_cases(spark, inputs), MODEL_FOLD_KEYS)
    )
    latest_folds = (
        sweep.select("fold_id").distinct().orderBy(desc("fold_id")).take(TEST_FOLDS + 1)
    )
    fold_ids = [row.fold_id for row in latest_folds]
    best_thresholds = sweep.filter(
        col("is_best") & col("fold_id").isin(fold_ids[TEST_FOLDS:])
    ).select(
        "model",
        col("threshold_pct").alias("chosen_pct"),
        col("f1").alias("validation_f1"),
    )
    test_metrics = materialize(
        sweep.filter(col("fold_id").isin(fold_ids[:TEST_FOLDS]))
        .join(best_thresholds, "model", "left")
        .filter(
            col("threshold_pct")
            == coalesce("chosen_pct", lit(metrics.DEFAULT_THRESHOLD_PCT))
        )
        .groupBy("model", "threshold_pct", "validation_f1")
        .agg(*[F.sum(column).alias(column) for column in ("tn", "fp", "fn", "tp")])
        .withColumn("test_f1", metrics.precision_recall_f1()["f1"])
    )
    best_models = [
        row.model for row in test_metrics.orderBy(desc("test_f1"), "model").take(1)
    ]
    return test_metrics.withColumn("is_best", col("model").isin(best_models))


def error_case_tables(
    spark: SparkSession, inputs: InputDirs, output: str | None = None
) -> DataFrame:
    """Classify each case as TP, FP, TN or FN and write one CSV report per outcome, ordered by model and review rank."""
    cases = read_cases(spark, inputs, "case_revenue").withColumn(
        "outcome", metrics.confusion_outcome(RECOMMENDATION_THRESHOLD)
    )
    ranked_cases = materialize(
        metrics.with_review_rank(
            cases, MODEL_KEYS, "case_revenue", TIE_BREAKERS
        ).select(
            *MODEL_KEYS,
            *TIE_BREAKERS,
            "probability",
            "case_revenue",
            "outcome",
            "review_rank",
        )
    )
    ReportWriter(spark, output, "error_cases").write_csv(
        {
            table: ranked_cases.filter(col("outcome") == outcome).orderBy(
                "model", "review_rank"
            )
            for outcome, table in metrics.CASE_TABLES.items()
        }
    )
    return ranked_cases


def category_recommendation_summary(
    spark: SparkSession, inputs: InputDirs
) -> DataFrame:
    """Summarize predicted and actual high performers by category for each model's latest fold."""
    n_cases = count("*")
    summary = (
        read_cases(spark, inputs, "category", "case_revenue")
        .groupBy("model", "category", "fold_id")
        .agg(
            n_cases.alias("n_cases"),
            count_if(col("probability") >= RECOMMENDATION_THRESHOLD).alias(
                "predicted_high"
            ),
            count_if("actual").alias("actual_high"),
            avg("probability").alias("avg_probability"),
            divide_or_zero(F.sum("case_revenue"), n_cases).alias("avg_revenue"),
        )
    )
    recency_rank = rank().over(Window.partitionBy("model").orderBy(desc("fold_id")))
    latest_summary = (
        summary.withColumn("recency", recency_rank)
        .filter("recency = 1")
        .drop("recency")
    )
    return latest_summary.filter(col("category").isNotNull())


def score_level_summary(spark: SparkSession, inputs: InputDirs) -> DataFrame:
    """Bin each model's scores into High, Medium and Low, and compare each level with actual outcomes."""
    return metrics.level_summary(read_cases(spark, inputs), MODEL_KEYS)


def approx_score_cutoffs(spark: SparkSession, inputs: InputDirs) -> DataFrame:
    """Estimate the lower score bounds of the Medium and High levels, per model and fold."""
    quantiles = sorted(metrics.LEVEL_QUANTILES.values())
    cutoffs = percentile_approx("probability", quantiles, metrics.SKETCH_ACCURACY)
    cutoffs_by_percentile = map_from_arrays(
        lit([round(quantile * 100) for quantile in quantiles]), cutoffs
    )
    grouped_cases = read_cases(spark, inputs).groupBy(*MODEL_FOLD_KEYS)
    fold_cutoffs = grouped_cases.agg(
        count("*").alias("n_cases"), cutoffs_by_percentile.alias("cutoffs")
    )
    exploded_cutoffs = fold_cutoffs.select(
        "*", explode("cutoffs").alias("quantile_pct", "cutoff")
    )
    return exploded_cutoffs.select(
        *MODEL_FOLD_KEYS, "quantile_pct", "n_cases", "cutoff"
    )


def approx_roc_auc(spark: SparkSession, inputs: InputDirs) -> DataFrame:
    """Approximate ROC-AUC per model and fold for low-cost monitoring of model performance over time."""
    return metrics.approximate_roc_auc(read_cases(spark, inputs), MODEL_FOLD_KEYS)
