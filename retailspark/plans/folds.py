"""The product training data: features and labels at every monthly cutoff, and a baseline to beat."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, when

from retailspark.models.encoding import StandardScaler, balanced_class_weight
from retailspark.operators import folds
from retailspark.operators.classification_metrics import (
    lift_at_cutoffs,
    ranking_metrics,
)
from retailspark.operators.folds import (
    FOLD_MONTH_COLUMNS,
    HISTORY_FEATURES,
    LABEL,
    OUTCOME_COLUMNS,
    FoldSchedule,
    in_folds,
)
from retailspark.operators.frames import zero_out_rounding_noise
from retailspark.operators.orders import UNKNOWN
from retailspark.operators.products import with_pricing_metrics
from retailspark.operators.ranking import with_row_number
from retailspark.operators.sales import (
    PANEL_MEASURES,
    MonthRange,
    get_complete_months,
    build_dense_panel,
    monthly_sales,
    get_sales_month_range,
)
from retailspark.plans.sales import SALES_TABLES, read_sales
from retailspark.session import broadcast_if_small, materialize, run_concurrently, store
from retailspark.sources.catalog import Catalog, InputDirs

FOLD_KEY = ("product_id", "fold_id")


@dataclass(frozen=True)
class ProductHistory:
    """The monthly sales of all products, with the calendar and the folds that they allow."""

    catalog: Catalog
    monthly: DataFrame
    months: MonthRange
    schedule: FoldSchedule

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        inputs: InputDirs,
        *,
        complete_months_only: bool = True,
        count_orders: bool = True,
        reused: bool = False,
        embargo: int = 0,
    ) -> ProductHistory:
        """Read the input tables. With ``reused`` the monthly sales are computed once, for several results.

        Distinct orders are the costliest figure, and can be left out where only revenue matters.
        """
        catalog = Catalog(spark, inputs, SALES_TABLES)
        monthly = monthly_sales(read_sales(catalog)).drop(
            "price_cents_sum", "order_month"
        )
        if not count_orders:
            monthly = monthly.drop("monthly_orders")
        if reused or not complete_months_only:
            monthly = materialize(monthly)
        months = (
            get_complete_months(catalog["shop_orders"])
            if complete_months_only
            else get_sales_month_range(monthly)
        )
        return cls(catalog, monthly, months, FoldSchedule(months.count, embargo))

    def panel(self) -> DataFrame:
        """Every priced product in every month."""
        measures = [name for name in PANEL_MEASURES if name in self.monthly.columns]
        return build_dense_panel(
            with_pricing_metrics(self.catalog["products"]),
            self.monthly,
            self.months,
            measures,
        )

    def fold_rows(self, *columns: str) -> DataFrame:
        """The given features and outcomes of every product in every fold."""
        return folds.build_cutoff_features(self.panel(), self.months, columns).filter(
            in_folds(self.schedule.folds)
        )

    def latest_rows(self, *columns: str) -> DataFrame:
        """The given features of every product with all months as its history; the outcome is still open."""
        return folds.build_cutoff_features(self.panel(), self.months, columns).filter(
            col("fold_id") == self.months.count
        )

    def stored_fold_rows(self, *columns: str) -> DataFrame:
        """``fold_rows`` computed once, as a table from which any split reads only its own folds and columns."""
        return store(self.fold_rows(*columns), "folds", partition_by=["fold_id"])

    def labelled(self) -> DataFrame:
        """Category, history features, future revenue and the top-quarter label of every stored fold row."""
        return folds.with_top_quartile_rank_label(
            self.stored_fold_rows("category", *HISTORY_FEATURES, "future_3m_revenue")
        )


def rolling_cutoff_features(spark: SparkSession, inputs: InputDirs) -> DataFrame:
    """Every product's attributes and sales history at each cutoff, using nothing after the cutoff."""
    return ProductHistory.read(spark, inputs).fold_rows(
        "cutoff_month", *HISTORY_FEATURES
    )


def recent_momentum_features(spark: SparkSession, inputs: InputDirs) -> DataFrame:
    """Every product's last 1, 3 and 6 months, its momentum and the season at each cutoff."""
    return zero_out_rounding_noise(
        ProductHistory.read(spark, inputs).fold_rows(*folds.MOMENTUM_FEATURES)
    )


def future_performance_labels(spark: SparkSession, inputs: InputDirs) -> DataFrame:
    """At each cutoff, label the quarter of products that earn the most in the next three months."""
    labelled = folds.with_future_rank(
        ProductHistory.read(spark, inputs).fold_rows(
            *FOLD_MONTH_COLUMNS, *OUTCOME_COLUMNS
        )
    )
    return labelled.select(
        *FOLD_KEY, *FOLD_MONTH_COLUMNS, *OUTCOME_COLUMNS, "future_revenue_rank", LABEL
    )


def quartile_labels(spark: SparkSession, inputs: InputDirs) -> DataFrame:
    """At each cutoff, label the products whose next three months reach the upper revenue quartile."""
    history = ProductHistory.read(
        spark, inputs, complete_months_only=False, count_orders=False
    )
    labelled = folds.with_upper_quartile_label(
        materialize(history.fold_rows("cutoff_month", "future_3m_revenue"))
    )
    return labelled.select(
        *FOLD_KEY, "cutoff_month", "future_3m_revenue", "revenue_threshold", LABEL
    )


def label_distribution(spark: SparkSession, inputs: InputDirs) -> DataFrame:
    """Size, class balance, mean outcome and role of every fold, to check before training."""
    history = ProductHistory.read(spark, inputs, count_orders=False)
    return folds.summarize_folds(
        history.fold_rows(*FOLD_MONTH_COLUMNS, "future_3m_revenue"), history.schedule
    )


def product_training_matrix(spark: SparkSession, inputs: InputDirs) -> DataFrame:
    """Model-ready folds: time split, label, class weight, category code and standardized features.

    Scaling and weights come from the training folds alone.
    """
    history = ProductHistory.read(spark, inputs)
    categories = (
        history.catalog["products"].select("category").fillna(UNKNOWN).distinct()
    )
    rows, numbered = run_concurrently(
        spark,
        lambda: history.labelled().fillna({"category": UNKNOWN}),
        lambda: broadcast_if_small(
            with_row_number(categories, ["category"], "category_no")
        ),
    )
    is_train = in_folds(history.schedule.train)
    scaler, (n_train, n_positive) = run_concurrently(
        spark,
        lambda: StandardScaler.fit(rows.filter(is_train), HISTORY_FEATURES),
        lambda: rows.filter(is_train)
        .agg(count("*"), count_if(col(LABEL) == 1))
        .first(),
    )
    return zero_out_rounding_noise(
        rows.filter(lit(n_train > 0))
        .join(numbered, "category")
        .select(
            *FOLD_KEY,
            when(is_train, "train").otherwise("test").alias("split"),
            LABEL,
            when(is_train, balanced_class_weight(LABEL, n_train, n_positive)).alias(
                "class_weight"
            ),
            (col("category_no") - 1).cast("int").alias("category_index"),
            *[
                value.alias(f"z_{name}")
                for name, value in zip(HISTORY_FEATURES, scaler.columns())
            ],
        )
    )


def history_baseline_backtest(spark: SparkSession, inputs: InputDirs) -> DataFrame:
    """Backtest the rule that past best sellers stay on top: the yardstick for the product classifiers."""
    rows = ProductHistory.read(spark, inputs, count_orders=False).fold_rows(
        "hist_total_revenue", "future_3m_revenue"
    )
    # The ranking metrics use only the order of the scores, so revenue can stand in for a probability.
    cases = materialize(
        folds.with_future_rank(rows).select(
            *FOLD_KEY,
            col("hist_total_revenue").alias("probability"),
            (col(LABEL) == 1).alias("actual"),
        )
    )
    lifts, quality = run_concurrently(
        spark,
        lambda: lift_at_cutoffs(cases, ["fold_id"], ["product_id"]),
        lambda: ranking_metrics(cases, ["fold_id"]),
    )
    backtest = lifts.filter(col("cut") == "top_25").join(quality, "fold_id")
    return backtest.select(
        "fold_id", "k", "hits", "precision_at_k", "lift_at_k", "roc_auc"
    )
