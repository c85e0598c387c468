"""Rolling-cutoff training sets: product features up to a cutoff and sales targets after it.

A fold's id is the number of months in its history. All folds are computed with window functions
partitioned by product over the dense monthly panel, which avoids scanning the panel once per cutoff.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_if,
    desc,
    month,
    stddev_samp,
    struct,
)

from retailspark.functions.dates import cyclical_encoding
from retailspark.functions.numeric import as_double, as_money, divide_or_zero
from retailspark.functions.rules import case_when, flag
from retailspark.operators.products import estimate_profit
from retailspark.operators.ranking import Distribution, with_row_number
from retailspark.operators.sales import MonthRange
from retailspark.session import materialize

MIN_HISTORY_MONTHS = 6
HORIZON_MONTHS = 3
TEST_FOLDS = 3
VALIDATION_FOLDS = 3
TOP_FRACTION = 0.25
RECENT_WINDOWS = (1, 3, 6)

LABEL = "high_future_performance"
FOLD_MONTH_COLUMNS = ("cutoff_month", "target_start_month", "target_end_month")
OUTCOME_COLUMNS = ("future_3m_quantity", "future_3m_revenue", "future_3m_orders")

HISTORY_FEATURES = (
    "price",
    "mrp",
    "margin_percentage",
    "shelf_life_days",
    "discount_rate",
    "hist_total_quantity",
    "hist_total_revenue",
    "hist_total_orders",
    "hist_mean_monthly_quantity",
    "hist_std_monthly_quantity",
    "hist_max_monthly_quantity",
    "hist_mean_monthly_revenue",
    "hist_std_monthly_revenue",
    "hist_active_months",
    "hist_demand_cv",
    "hist_revenue_cv",
    "hist_sales_frequency",
    "estimated_hist_profit",
)

MOMENTUM_FEATURES = (
    *[
        f"recent_{window_size}m_{measure}"
        for window_size in RECENT_WINDOWS
        for measure in ("quantity", "revenue", "orders", "active_months")
    ],
    "recent_3m_avg_revenue",
    "recent_6m_avg_revenue",
    "recent_3m_avg_quantity",
    "recent_6m_avg_quantity",
    "revenue_momentum_3m_vs_hist",
    "quantity_momentum_3m_vs_hist",
    "cutoff_month_number",
    "cutoff_month_sin",
    "cutoff_month_cos",
)


@dataclass(frozen=True)
class FoldSchedule:
    """Train, validation and test fold assignments for a given number of months.

    The three-month target windows of adjacent folds overlap. An ``embargo`` of two folds prevents
    leakage by keeping training labels out of the months that a later fold is evaluated on.
    """

    n_months: int
    embargo: int = 0

    @property
    def folds(self) -> range:
        """All folds with enough history and a complete forecast horizon."""
        return range(MIN_HISTORY_MONTHS, self.n_months - HORIZON_MONTHS + 1)

    @property
    def test(self) -> range:
        """The latest folds, held out from all training."""
        return self.folds[-TEST_FOLDS:]

    @property
    def train(self) -> range:
        """The folds used to train the final models."""
        return self.before(self.test.start)

    @property
    def validation(self) -> list[int]:
        """The latest training folds, excluding any with no earlier folds to train on."""
        return [fold for fold in self.train[-VALIDATION_FOLDS:] if self.before(fold)]

    def before(self, fold: int) -> range:
        """Return the folds available for training a model that is evaluated on ``fold``."""
        return range(MIN_HISTORY_MONTHS, fold - self.embargo)

    def uses(self) -> list[tuple[str, int, str]]:
        """List the training, embargoed and evaluation folds of each validation step and the test step."""
        eval_steps = {
            f"validation_{fold}": range(fold, fold + 1) for fold in self.validation
        } | {"test": self.test}
        return [
            (
                step,
                fold,
                (
                    "judged"
                    if fold in holdout
                    else "fitted" if fold in self.before(holdout.start) else "left_out"
                ),
            )
            for step, holdout in eval_steps.items()
            for fold in range(self.folds.start, holdout.stop)
        ]

    def role(self) -> Column:
        """Return each row's fold role: 'test', 'validation', 'train' or 'embargo'."""
        return case_when(
            (in_folds(self.test), "test"),
            (in_folds(self.train[-VALIDATION_FOLDS:]), "validation"),
            (in_folds(self.train), "train"),
            otherwise="embargo",
        )


def in_folds(folds: range) -> Column:
    """Return a predicate matching rows whose ``fold_id`` is in ``folds``."""
    return col("fold_id").between(folds.start, folds.stop - 1)


def build_cutoff_features(
    panel: DataFrame, months: MonthRange, columns: Sequence[str]
) -> DataFrame:
    """Build the requested features and targets for every cutoff month of a dense panel with pricing columns."""
    df = panel.withColumnRenamed("month_no", "fold_id")
    requested_cols = set(columns)
    if requested_cols & set(FOLD_MONTH_COLUMNS):
        month_labels = [
            months.label_of(col("fold_id") + offset)
            for offset in (0, 1, HORIZON_MONTHS)
        ]
        df = df.withColumns(dict(zip(FOLD_MONTH_COLUMNS, month_labels)))
    if requested_cols & set(OUTCOME_COLUMNS):
        df = df.withColumns(
            _window_sums(df, "future_3m", _month_window(1, HORIZON_MONTHS))
        )
    if requested_cols & {*HISTORY_FEATURES, *MOMENTUM_FEATURES}:
        df = _with_history_features(df)
    if requested_cols & set(MOMENTUM_FEATURES):
        df = _with_momentum_features(df, season=month(months.start_of("fold_id")))
    return df.select("product_id", "fold_id", *columns)


def top_quartile_count(n_products: Column) -> Column:
    """Return the number of products in the top quartile, rounded up."""
    return ceil(n_products * TOP_FRACTION)


def with_future_rank(folds: DataFrame) -> DataFrame:
    """Rank each fold's products by future revenue and label exactly the top quartile, rounded up."""
    order_by = [desc("future_3m_revenue"), "product_id"]
    ranked = with_row_number(folds, order_by, "future_revenue_rank", ["fold_id"])
    is_top_quartile = col("future_revenue_rank") <= top_quartile_count(
        col("future_revenue_rank_total")
    )
    return ranked.withColumn(LABEL, flag(is_top_quartile)).drop(
        "future_revenue_rank_total"
    )


def with_top_quartile_rank_label(folds: DataFrame) -> DataFrame:
    """Add the ``with_future_rank`` label to a wide, materialized DataFrame, shuffling only three columns."""
    sort_key = struct((-col("future_3m_revenue")).alias("shortfall"), "product_id")
    ranked = with_future_rank(
        folds.select("fold_id", "product_id", "future_3m_revenue")
    )
    bounds = materialize(
        ranked.filter(col(LABEL) == 1)
        .groupBy("fold_id")
        .agg(F.max(sort_key).alias("_last_place"))
    )
    # Safe to broadcast: one row per fold, bounded by the number of months.
    joined = folds.join(broadcast(bounds), "fold_id")
    return joined.select(
        *folds.columns, flag(sort_key <= col("_last_place")).alias(LABEL)
    )


def with_upper_quartile_label(folds: DataFrame) -> DataFrame:
    """Label materialized rows with future revenue at or above their fold's upper quartile; ties share a label."""
    distribution = Distribution(folds, {"revenue": "future_3m_revenue"}, ["fold_id"])
    thresholds = materialize(
        distribution.quantiles({"revenue_threshold": 1 - TOP_FRACTION}).drop("measure")
    )
    # Safe to broadcast: one row per fold, bounded by the number of months.
    joined = folds.join(broadcast(thresholds), "fold_id")
    return joined.withColumn(
        LABEL, flag(as_double("future_3m_revenue") >= col("revenue_threshold"))
    )


def summarize_folds(folds: DataFrame, schedule: FoldSchedule) -> DataFrame:
    """Summarize each fold's size, class balance and role.

    Without a label column, the positive count is the size of the top quartile, which needs no ranking.
    """
    n_samples = count("*")
    n_positive = (
        F.sum(LABEL) if LABEL in folds.columns else top_quartile_count(n_samples)
    )
    summary = folds.groupBy("fold_id", *FOLD_MONTH_COLUMNS).agg(
        n_samples.alias("n_samples"),
        n_positive.alias("n_positive"),
        divide_or_zero(n_positive, n_samples).alias("positive_rate"),
        divide_or_zero(F.sum("future_3m_revenue"), n_samples).alias(
            "avg_future_revenue"
        ),
    )
    return summary.withColumn("fold_role", schedule.role())


def _month_window(start: int, end: int) -> WindowSpec:
    """Return a per-product window from ``start`` to ``end``, in months relative to the cutoff."""
    return Window.partitionBy("product_id").orderBy("fold_id").rowsBetween(start, end)


def _window_sums(df: DataFrame, prefix: str, window: WindowSpec) -> dict[str, Column]:
    sums = {
        f"{prefix}_quantity": F.sum("monthly_quantity").over(window),
        f"{prefix}_revenue": as_money(F.sum("monthly_revenue").over(window)),
    }
    if "monthly_orders" in df.columns:
        # Each order belongs to one month, so distinct order counts are additive across months.
        sums[f"{prefix}_orders"] = F.sum("monthly_orders").over(window)
    return sums


def _count_active_months(window: WindowSpec) -> Column:
    return count_if(col("monthly_quantity") > 0).over(window).cast("int")


def _with_history_features(df: DataFrame) -> DataFrame:
    history_window = _month_window(Window.unboundedPreceding, 0)
    aggregates = {
        **_window_sums(df, "hist_total", history_window),
        "hist_std_monthly_quantity": stddev_samp("monthly_quantity").over(
            history_window
        ),
        "hist_std_monthly_revenue": stddev_samp("monthly_revenue").over(history_window),
        "hist_max_monthly_quantity": F.max("monthly_quantity").over(history_window),
        "hist_active_months": _count_active_months(history_window),
    }
    mean_quantity = divide_or_zero("hist_total_quantity", "fold_id")
    mean_revenue = divide_or_zero("hist_total_revenue", "fold_id")
    return df.withColumns(aggregates).withColumns(
        {
            "hist_mean_monthly_quantity": mean_quantity,
            "hist_mean_monthly_revenue": mean_revenue,
            "hist_demand_cv": divide_or_zero(
                "hist_std_monthly_quantity", mean_quantity
            ),
            "hist_revenue_cv": divide_or_zero("hist_std_monthly_revenue", mean_revenue),
            "hist_sales_frequency": divide_or_zero("hist_active_months", "fold_id"),
            "estimated_hist_profit": estimate_profit("hist_total_revenue"),
        }
    )


def _with_momentum_features(df: DataFrame, season: Column) -> DataFrame:
    rolling_features = {}
    for window_size in RECENT_WINDOWS:
        window = _month_window(1 - window_size, 0)
        rolling_features |= _window_sums(df, f"recent_{window_size}m", window)
        rolling_features[f"recent_{window_size}m_active_months"] = _count_active_months(
            window
        )
    derived = {
        "cutoff_month_number": season,
        **cyclical_encoding("cutoff_month", season, 12),
    }
    for measure in ("quantity", "revenue"):
        for window_size in RECENT_WINDOWS[1:]:
            derived[f"recent_{window_size}m_avg_{measure}"] = (
                as_double(f"recent_{window_size}m_{measure}") / window_size
            )
        # (recent mean - historical mean) / historical mean, cross-multiplied to keep the difference exact.
        recent_scaled = col(f"recent_3m_{measure}") * col("fold_id")
        hist_scaled = col(f"hist_total_{measure}") * 3
        derived[f"{measure}_momentum_3m_vs_hist"] = divide_or_zero(
            recent_scaled - hist_scaled, hist_scaled
        )
    return df.withColumns(rolling_features).withColumns(derived)
