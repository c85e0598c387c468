"""Run a job from the command line: ``python -m retailspark JOB --input FOLDER --output FOLDER``."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from retailspark.jobs import (
    classifiers,
    decisions,
    delivery_risk,
    forecasts,
    master_table,
)
from retailspark.plans import (
    clusters,
    corrections,
    delivery,
    evaluation,
    loading,
    product_models,
    product_searches,
    sales,
)
from retailspark.session import build_session
from retailspark.sources.catalog import MissingTableError, MultiLineRecordError
from retailspark.sources.reports import ReportWriter
from retailspark.sources.schemas import MissingColumnError
from retailspark.streaming import deliveries, totals

JOBS = {
    "portfolio": decisions.portfolio_decision_job,
    "inventory": decisions.inventory_decision_job,
    "clusters": clusters.product_clusters,
    "daily-forecast": forecasts.daily_forecast_job,
    "tuned-forecast": forecasts.tuned_forecast_job,
    "next-14-days": forecasts.next_14_days_forecast_job,
    "order-master": master_table.order_master_job,
    "delivery-risk": delivery_risk.delivery_risk_job,
    "delivery-models": delivery.delivery_model_comparison,
    "delivery-rules": delivery.delivery_tree_rules,
    "quartile-classifier": classifiers.quartile_classifier_job,
    "tuned-classifier": classifiers.tuned_classifier_job,
    "momentum-classifier": classifiers.momentum_classifier_job,
    "classifier-benchmark": classifiers.classifier_benchmark_job,
    "embargoed-classifier": classifiers.embargoed_classifier_job,
    "network-search": product_searches.product_network_search,
    "tree-search": product_searches.product_tree_search,
    "next-quarter": product_models.next_quarter_recommendations,
    "future-revenue": product_models.future_revenue_regression,
    "error-cases": evaluation.error_case_tables,
    "monthly-panel": sales.monthly_sales_panel,
    "product-report": loading.product_report_csv_export,
    "load-orders": loading.load_orders_csv,
    "load-order-items": loading.load_order_items_csv,
    "load-products": loading.load_products_csv,
    "load-monthly-panel": loading.csv_to_monthly_panel,
    "upsert-orders": corrections.orders_upsert,
    "refresh-monthly-sales": corrections.monthly_sales_refresh,
    "stream-store-totals": totals.stream_store_daily_totals,
    "stream-monthly-sales": totals.stream_monthly_sales,
    "stream-stock-alerts": totals.stream_stock_alerts,
    "stream-deliveries": deliveries.stream_order_deliveries,
    "stream-delay-risk": deliveries.stream_delay_risk_scores,
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the job that the arguments name; bad input ends the program with a one-line message."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("retailspark").setLevel(logging.INFO)
    spark = build_session(options.master, dict(options.conf))
    try:
        options.job(spark, options.input, options.output)
    except (MissingTableError, MissingColumnError, MultiLineRecordError) as problem:
        parser.exit(1, f"{problem}\n")


def _build_parser() -> argparse.ArgumentParser:
    summaries = [
        f"  {name:<23}{job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    ]
    parser = argparse.ArgumentParser(
        prog="retailspark",
        description="Retail decision support on Spark.",
        epilog="\n".join(["jobs:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job",
        type=_job,
        metavar="JOB",
        help="a job below, or a query such as portfolio.abc_classes",
    )
    parser.add_argument(
        "--input",
        nargs="+",
        required=True,
        metavar="FOLDER",
        help="searched in order for each table",
    )
    parser.add_argument(
        "--output",
        required=True,
        metavar="FOLDER",
        help="where the job writes its tables",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit has set it"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        metavar="KEY=VALUE",
        help="Spark setting",
    )
    return parser


def _job(name: str) -> Callable[[SparkSession, Sequence[str], str], object]:
    """The named job, or one that writes the result of the query ``<module>.<function>`` as CSV."""
    if name in JOBS:
        return JOBS[name]
    try:
        query = pkgutil.resolve_name(f"retailspark.plans.{name}")
    except (AttributeError, ValueError):
        query = None
    if not inspect.isfunction(query) or list(inspect.signature(query).parameters)[
        :2
    ] != ["spark", "inputs"]:
        raise argparse.ArgumentTypeError(
            f"'{name}' is neither a job nor a query; see --help"
        )

    def export(spark: SparkSession, inputs: Sequence[str], output: str) -> None:
        ReportWriter(spark, output, query.__name__).write_csv(
            {query.__name__: query(spark, inputs)}
        )

    return export


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got '{text}'")
    return key, value
