"""Aggregate orders and order lines into sales by product and month."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_list,
    count_distinct,
    date_add,
    date_sub,
    explode,
    lit,
    map_from_entries,
    months_between,
    sequence,
    struct,
    try_element_at,
)

from retailspark.functions.dates import to_calendar_date, format_year_month, month_start
from retailspark.functions.numeric import (
    ColumnOrName,
    as_column,
    from_cents,
    to_cents,
    zero_if_null,
)
from retailspark.session import materialize, repartition_for_compute

PANEL_MEASURES = (
    "monthly_quantity",
    "monthly_revenue",
    "monthly_order_lines",
    "monthly_orders",
)
PANEL_COLUMNS = ("product_id", "order_month", *PANEL_MEASURES)


@dataclass(frozen=True)
class MonthRange:
    """A range of ``count`` consecutive months, numbered from 1; ``first`` is the first day of month 1."""

    first: date
    count: int

    @classmethod
    def spanning(
        cls, df: DataFrame, first_month: Column, last_month: Column
    ) -> MonthRange:
        """Build an inclusive range from two aggregates of ``df``, each evaluating to the first day of a month."""
        count = months_between(last_month, first_month).cast("int") + 1
        bounds = df.agg(first_month.alias("start"), count.alias("months")).first()
        return cls(bounds.start or date(1970, 1, 1), max(bounds.months or 0, 0))

    def start_of(self, month_no: ColumnOrName) -> Column:
        """Return the first day of month number ``month_no``."""
        return add_months(
            lit(self.first.isoformat()).cast("date"), as_column(month_no) - 1
        )

    def label_of(self, month_no: ColumnOrName) -> Column:
        """Format month number ``month_no`` as 'yyyy-MM'."""
        return format_year_month(self.start_of(month_no))

    def holds(self, month: ColumnOrName) -> Column:
        """Check whether ``month``, given as its first day, is within the range."""
        return as_column(month).between(
            self.start_of(lit(1)), self.start_of(lit(self.count))
        )


def get_complete_months(
    df: DataFrame, start_col: str = "order_date", end_col: str = "order_date"
) -> MonthRange:
    """Return the complete months between the earliest and latest order dates.

    Partial months are excluded because models would mistake them for a drop in demand.
    """
    first_month = add_months(
        month_start(date_sub(to_calendar_date(F.min(start_col)), 1)), 1
    )
    last_month = add_months(
        month_start(date_add(to_calendar_date(F.max(end_col)), 1)), -1
    )
    return MonthRange.spanning(df, first_month, last_month)


def get_sales_month_range(monthly_sales: DataFrame) -> MonthRange:
    """Return the months from the first to the last sale, including partial months."""
    return MonthRange.spanning(monthly_sales, F.min("month"), F.max("month"))


def deduplicate_dated_orders(orders: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct ``order_id``, ``order_date`` and ``columns`` of orders with a non-null date.

    Duplicates are exact row copies, so only the selected columns are compared and shuffled. Deduplicating
    on more than the id also gives a downstream join its own exchange, where Spark can split skewed partitions.
    """
    return (
        orders.filter(col("order_date").isNotNull())
        .select("order_id", "order_date", *columns)
        .distinct()
    )


def build_sales_lines(
    orders: DataFrame, items: DataFrame, *order_columns: str
) -> DataFrame:
    """Join order lines to dated orders, adding ``month`` and amounts in cents. Null quantities and prices become 0."""
    dated_orders = deduplicate_dated_orders(orders, *order_columns).withColumn(
        "month", month_start("order_date")
    )
    numeric_columns = {
        "quantity": zero_if_null("quantity"),
        "price_cents": zero_if_null(to_cents("unit_price")),
    }
    lines = (
        items.withColumns(numeric_columns)
        .drop("unit_price")
        .join(dated_orders, "order_id")
    )
    return lines.withColumn("revenue_cents", col("quantity") * col("price_cents"))


def revenue_sum() -> Column:
    """Return an aggregate expression for the total revenue of sales lines."""
    return from_cents(F.sum("revenue_cents"))


def monthly_sales(lines: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Aggregate sales lines by product and month. Lines with a null ``product_id`` form their own group."""
    totals = lines.groupBy("product_id", "month").agg(
        F.sum("quantity").alias("monthly_quantity"),
        revenue_sum().alias("monthly_revenue"),
        F.count("*").alias("monthly_order_lines"),
        count_distinct("order_id").alias("monthly_orders"),
        F.sum("price_cents").alias("price_cents_sum"),
        *extra_aggregates,
    )
    return totals.withColumn("order_month", format_year_month("month"))


def build_dense_panel(
    products: DataFrame,
    monthly_sales: DataFrame,
    months: MonthRange,
    measures: Sequence[str] = PANEL_MEASURES,
) -> DataFrame:
    """Expand each row of ``products`` to one row per month in the range, filling months without sales with 0.

    Each product's sales are collected into one map, bounded in size by the number of months. Missing months
    are generated after the join, so they are not shuffled and per-product windows can run in the same stage.
    """
    entry = struct("month", struct(*measures))
    sales_history = (
        monthly_sales.filter(months.holds("month"))
        .groupBy("product_id")
        .agg(map_from_entries(collect_list(entry)).alias("_history"))
    )
    return (
        repartition_for_compute(products, "product_id")
        .join(sales_history, "product_id", "left")
        .withColumn("month_no", explode(sequence(lit(1), lit(months.count))))
        .filter(lit(months.count > 0))
        .withColumn("_sales", try_element_at("_history", months.start_of("month_no")))
        .withColumns({name: zero_if_null(f"_sales.{name}") for name in measures})
        .withColumn("order_month", months.label_of("month_no"))
        .drop("_history", "_sales")
    )


def build_demand_panel(products: DataFrame, monthly_sales: DataFrame) -> DataFrame:
    """Return each product's quantity and revenue for every month in the overall sales range."""
    measures = ("monthly_quantity", "monthly_revenue")
    panel = build_dense_panel(
        products, monthly_sales, get_sales_month_range(monthly_sales), measures
    )
    return panel.select("product_id", "order_month", *measures)


def compute_order_coverage(orders: DataFrame) -> DataFrame:
    """Return the order count, first and last order dates, and a completeness flag for each month with orders."""
    coverage = materialize(
        deduplicate_dated_orders(orders)
        .groupBy(month_start("order_date").alias("month"))
        .agg(
            F.count("*").alias("n_orders"),
            F.min("order_date").alias("first_date"),
            F.max("order_date").alias("last_date"),
        )
    )
    complete_months = get_complete_months(coverage, "first_date", "last_date")
    return coverage.select(
        format_year_month("month").alias("order_month"),
        "n_orders",
        "first_date",
        "last_date",
        complete_months.holds("month").alias("is_used_for_model"),
    )
