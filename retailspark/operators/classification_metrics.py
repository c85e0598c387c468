"""Binary classification metrics. Inputs have non-null ``actual`` (boolean) and ``probability`` columns.

Metrics are exact unless named as approximate, and no group has to fit into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    count,
    count_if,
    create_map,
    desc,
    explode,
    greatest,
    inline,
    lit,
    percentile_approx,
    rint,
    sequence,
    stack,
    struct,
    when,
)

from retailspark.functions.numeric import (
    as_double,
    midpoint_quantile_levels,
    divide_or_zero,
    divide_or_null,
    zero_if_null,
)
from retailspark.functions.rules import case_when, score_level
from retailspark.operators.ranking import (
    Distribution,
    with_best_flag,
    with_row_number,
    with_running_totals,
)
from retailspark.session import broadcast_if_small, materialize

# Decision threshold sweep bounds and default, in percent.
LOWEST_THRESHOLD_PCT = 10
HIGHEST_THRESHOLD_PCT = 90
DEFAULT_THRESHOLD_PCT = 50
# Probability at which the selected random forest recommends a product.
RECOMMENDATION_THRESHOLD = 0.54
# Score quantiles used as the lower bounds of the High and Medium levels.
LEVEL_QUANTILES = {"high_cutoff": 0.9, "medium_cutoff": 0.5}
# Output table for each confusion matrix outcome.
CASE_TABLES = {
    "TP": "true_positive_cases",
    "FP": "false_positive_cases",
    "FN": "false_negative_cases",
    "TN": "true_negative_cases",
}

# Quantile sketches have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000
SKETCH_QUANTILE_COUNT = 500


def confusion_counts(threshold: Column | float) -> list[Column]:
    """Return ``tn``, ``fp``, ``fn`` and ``tp`` aggregates, predicting positive at or above ``threshold``."""
    actual = col("actual")
    predicted = col("probability") >= threshold
    return [
        count_if(~predicted & ~actual).alias("tn"),
        count_if(predicted & ~actual).alias("fp"),
        count_if(~predicted & actual).alias("fn"),
        count_if(predicted & actual).alias("tp"),
    ]


def precision_recall_f1() -> dict[str, Column]:
    """Return precision, recall and F1 from ``tp``, ``fp`` and ``fn``; a zero denominator yields 0."""
    tp, fp, fn = col("tp"), col("fp"), col("fn")
    return {
        "precision": divide_or_zero(tp, tp + fp),
        "recall": divide_or_zero(tp, tp + fn),
        "f1": divide_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def threshold_metrics(
    predictions: DataFrame, by: Sequence[str], threshold: Column | float = 0.5
) -> DataFrame:
    """Compute confusion counts, their derived metrics and the Brier score per group."""
    tn, fp, fn, tp = (col(name) for name in ("tn", "fp", "fn", "tp"))
    error = col("probability") - as_double("actual")
    counts = predictions.groupBy(*by).agg(
        *confusion_counts(threshold), avg(error * error).alias("brier_score")
    )
    metrics = precision_recall_f1()
    accuracy = divide_or_zero(tn + tp, tn + fp + fn + tp)
    specificity = divide_or_zero(tn, tn + fp)
    has_both_classes = (tp + fn > 0) & (tn + fp > 0)
    balanced_accuracy = when(
        has_both_classes, (metrics["recall"] + specificity) / 2
    ).otherwise(accuracy)
    return counts.select(
        *by,
        tn,
        fp,
        fn,
        tp,
        accuracy.alias("accuracy"),
        balanced_accuracy.alias("balanced_accuracy"),
        metrics["precision"].alias("precision"),
        metrics["recall"].alias("recall"),
        specificity.alias("specificity"),
        metrics["f1"].alias("f1"),
        "brier_score",
    )


def per_class_report(confusion: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute precision, recall, F1 and support for each class from confusion counts."""
    stacked_counts = stack(lit(2), lit(0), "tn", "fn", "fp", lit(1), "tp", "fp", "fn")
    counts = confusion.select(
        *by, stacked_counts.alias("actual_class", "tp", "fp", "fn")
    )
    return counts.withColumns(
        {**precision_recall_f1(), "support": col("tp") + col("fn")}
    ).drop("tp", "fp", "fn")


def curve_points(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the ROC and precision-recall curves, with one point per distinct score."""
    return _cumulative_counts_by_score(predictions, by).select(
        *by,
        col("probability").alias("threshold"),
        "tp",
        "fp",
        divide_or_null("tp", "tp_total").alias("recall"),
        divide_or_null("fp", "fp_total").alias("false_positive_rate"),
        divide_or_zero("tp", col("tp") + col("fp")).alias("precision"),
    )


def ranking_metrics(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ROC-AUC (ties get half credit) and non-interpolated average precision per group."""
    precision_sum = F.sum(
        col("positives") * divide_or_zero("tp", col("tp") + col("fp"))
    )
    return (
        _cumulative_counts_by_score(predictions, by)
        .groupBy(*by)
        .agg(
            F.sum(col("positives") + col("negatives")).alias("n_cases"),
            F.sum("positives").alias("n_positive"),
            _roc_auc().alias("roc_auc"),
            divide_or_zero(precision_sum, F.sum("positives")).alias(
                "average_precision"
            ),
        )
    )


def approximate_roc_auc(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Estimate ROC-AUC to within 0.003 from a single aggregation, without sorting the predictions.

    Each class's score distribution is approximated by evenly spaced quantiles. Unlike fixed-width bins,
    quantiles adapt to scores that are tied or concentrated in a narrow range.
    """
    levels = midpoint_quantile_levels(SKETCH_QUANTILE_COUNT)

    def build_sketch(actual: bool) -> Column:
        scores = when(col("actual") == actual, col("probability"))
        return percentile_approx(scores, levels, SKETCH_ACCURACY)

    group_cols = [*by, "n_cases", "n_positive"]
    sketches = predictions.groupBy(*by).agg(
        count("*").alias("n_cases"),
        count_if("actual").alias("n_positive"),
        create_map(
            lit(True), build_sketch(True), lit(False), build_sketch(False)
        ).alias("sketches"),
    )
    class_quantiles = sketches.select(
        *group_cols, explode("sketches").alias("actual", "scores")
    )
    counts = _class_counts(
        class_quantiles.withColumn("probability", explode("scores")),
        [*group_cols, "probability"],
    )
    # Each window partition has at most 2 * SKETCH_QUANTILE_COUNT rows.
    score_window = Window.partitionBy(*by).orderBy(desc("probability"))
    counts = counts.withColumn("tp", F.sum("positives").over(score_window))
    return counts.groupBy(*group_cols).agg(_roc_auc().alias("approx_auc"))


def lift_at_cutoffs(
    predictions: DataFrame, by: Sequence[str], tie_breakers: Sequence[str]
) -> DataFrame:
    """Compute precision, recall and lift at k, where k is 10% of rows, 25% of rows and the positive count."""
    sum_exprs = {"place": lit(1), "found": col("actual").cast("int")}
    projected = predictions.select(*by, *tie_breakers, "probability", "actual")
    ranked = with_running_totals(
        projected, [desc("probability"), *tie_breakers], sum_exprs, by
    )
    n_cases = col("place_total")
    n_positive = col("found_total")
    k_values = {
        "top_10": ceil(n_cases / 10),
        "top_25": ceil(n_cases / 4),
        "positives": n_positive,
    }
    cutoffs = array(
        *[struct(lit(name).alias("cut"), k.alias("k")) for name, k in k_values.items()]
    )
    # The row at rank k holds the cumulative hit count; fall back to the first row when k is 0.
    cutoff_rows = ranked.select("*", inline(cutoffs)).filter(
        col("place") == greatest("k", lit(1))
    )
    precision = divide_or_null("found", "k")
    return cutoff_rows.select(
        *by,
        "cut",
        "k",
        col("found").alias("hits"),
        precision.alias("precision_at_k"),
        divide_or_zero("found", n_positive).alias("recall_at_k"),
        divide_or_zero(precision, n_positive / n_cases).alias("lift_at_k"),
    )


def sweep_thresholds(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute confusion counts and metrics at each whole-percent threshold in the sweep range.

    ``is_best`` marks the highest F1, breaking ties by recall, precision, then lowest threshold.
    Predictions are first bucketed by the highest threshold they meet, so the input is scanned only once.
    """
    nearest_pct = rint(col("probability") * 100)
    bucket_pct = (
        nearest_pct - (col("probability") < nearest_pct / 100).cast("int")
    ).cast("int")
    buckets = _class_counts(
        predictions.withColumn("reached", bucket_pct), [*by, "reached"]
    )
    thresholds = sequence(lit(LOWEST_THRESHOLD_PCT), lit(HIGHEST_THRESHOLD_PCT))
    meets_threshold = col("reached") >= col("threshold_pct")
    counts = (
        buckets.repartition(*by)
        .withColumn("threshold_pct", explode(thresholds))
        .groupBy(*by, "threshold_pct")
        .agg(
            zero_if_null(F.sum(when(meets_threshold, col("positives")))).alias("tp"),
            zero_if_null(F.sum(when(meets_threshold, col("negatives")))).alias("fp"),
            zero_if_null(F.sum(when(~meets_threshold, col("positives")))).alias("fn"),
            zero_if_null(F.sum(when(~meets_threshold, col("negatives")))).alias("tn"),
        )
    )
    order_by = [desc("f1"), desc("recall"), desc("precision"), "threshold_pct"]
    return with_best_flag(counts.withColumns(precision_recall_f1()), order_by, by)


def confusion_outcome(threshold: Column | float) -> Column:
    """Label each row 'TP', 'FP', 'FN' or 'TN', predicting positive at or above ``threshold``."""
    actual = col("actual")
    predicted = col("probability") >= threshold
    return case_when(
        (predicted & actual, "TP"), (predicted, "FP"), (actual, "FN"), otherwise="TN"
    )


def review_order(revenue_col: str) -> list[Column]:
    """Return descending sort keys within an ``outcome``: revenue for false negatives, otherwise confidence."""
    outcome = col("outcome")
    probability = col("probability")
    confidence = case_when(
        (outcome == "FN", None), (outcome == "TN", -probability), otherwise=probability
    )
    return [
        confidence.desc(),
        when(outcome == "FN", col(revenue_col)).desc_nulls_last(),
    ]


def with_review_rank(
    predictions: DataFrame,
    by: Sequence[str],
    revenue_col: str,
    tie_breakers: Sequence[str],
) -> DataFrame:
    """Add ``review_rank``, the row number in review order within each group and ``outcome``."""
    order_by = [*review_order(revenue_col), *tie_breakers]
    return with_row_number(predictions, order_by, "review_rank", [*by, "outcome"]).drop(
        "review_rank_total"
    )


def level_cutoffs(scored: DataFrame, score_col: str) -> dict[str, float | None]:
    """Return the exact lower bounds of the High and Medium score levels over all rows."""
    quantiles = Distribution(scored, {"score": score_col}).quantile_values(
        *LEVEL_QUANTILES.values()
    )
    return {name: values["score"] for name, values in zip(LEVEL_QUANTILES, quantiles)}


def level_summary(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Bucket each group's scores into quantile-based levels and report each level's positive rate and mean score."""
    counts = materialize(_class_counts(predictions, [*by, "probability"]))
    n_cases = col("positives") + col("negatives")
    cutoffs = (
        Distribution(counts, {"score": "probability"}, by, n_cases)
        .quantiles(LEVEL_QUANTILES)
        .drop("measure")
    )
    scores = counts.join(broadcast_if_small(cutoffs), list(by))
    level = score_level(col("probability"), col("high_cutoff"), col("medium_cutoff"))
    return scores.groupBy(*by, level.alias("score_level")).agg(
        F.sum(n_cases).alias("n_cases"),
        divide_or_zero(F.sum("positives"), F.sum(n_cases)).alias("actual_rate"),
        divide_or_zero(F.sum(n_cases * col("probability")), F.sum(n_cases)).alias(
            "avg_score"
        ),
        *[F.max(cutoff).alias(cutoff) for cutoff in LEVEL_QUANTILES],
    )


def _class_counts(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    actual = col("actual")
    return predictions.groupBy(*by).agg(
        count_if(actual).alias("positives"), count_if(~actual).alias("negatives")
    )


def _cumulative_counts_by_score(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return class counts per distinct score, plus cumulative true and false positives at or above it."""
    counts = _class_counts(predictions, [*by, "probability"])
    return with_running_totals(
        counts, [desc("probability")], {"tp": "positives", "fp": "negatives"}, by
    )


def _roc_auc() -> Column:
    concordant_pairs = F.sum(col("negatives") * (col("tp") - col("positives") / 2))
    return divide_or_null(
        concordant_pairs, as_double(F.sum("positives")) * F.sum("negatives")
    )
