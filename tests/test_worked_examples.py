"""Test business rules on examples small enough to verify by hand."""

from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from retailspark.operators import classification_metrics as metrics
from retailspark.operators import segments, series
from retailspark.operators.folds import (
    LABEL,
    with_top_quartile_rank_label,
    with_upper_quartile_label,
)
from retailspark.operators.frames import create_metadata_table
from retailspark.operators.sales import MonthRange, get_complete_months
from retailspark.plans import inventory, portfolio
from tests import datasets


def make_revenue_df(spark, amounts, column="total_revenue"):
    rows = [
        (product_id, 6, Decimal(amount)) for product_id, amount in enumerate(amounts)
    ]
    return create_metadata_table(
        spark, rows, f"product_id bigint, fold_id int, {column} decimal(18,2)"
    )


def collect_by_product(df, column):
    return [row[column] for row in df.orderBy("product_id").collect()]


@pytest.mark.parametrize(
    ("amounts", "classes"),
    [
        (["0.70", "0.10", "0.10", "0.05", "0.05"], "AABBC"),
        (["81", "19"], "BC"),
        (["5", "-5"], "CC"),
    ],
    ids=["exactly on the limits", "crossing 80%", "nothing earned"],
)
def test_abc_class_thresholds(spark, amounts, classes):
    assert collect_by_product(
        segments.with_abc_class(make_revenue_df(spark, amounts)), "abc_class"
    ) == list(classes)


def test_xyz_classes_use_tertiles_and_priority_levels_use_quartiles(spark):
    products = spark.range(268).selectExpr(
        "id / 100 AS demand_cv", "sqrt(id) AS priority_score"
    )
    distribution = segments.compute_rounded_distribution(
        products, "demand_cv", "priority_score"
    )
    rows = segments.with_priority_level(
        segments.with_xyz_class(products, distribution), distribution
    ).collect()
    assert Counter(row.xyz_class for row in rows) == {"X": 89, "Y": 89, "Z": 90}
    assert Counter(row.priority_level for row in rows) == dict.fromkeys(
        ["Critical", "High", "Medium", "Low"], 67
    )


def test_ties_share_a_quartile_label_but_not_a_rank_label(spark):
    tied_revenue = make_revenue_df(spark, [1, 9, 9, 9, 0], "future_3m_revenue")
    assert collect_by_product(with_top_quartile_rank_label(tied_revenue), LABEL) == [
        0,
        1,
        1,
        0,
        0,
    ]
    assert collect_by_product(with_upper_quartile_label(tied_revenue), LABEL) == [
        0,
        1,
        1,
        1,
        0,
    ]


@pytest.mark.parametrize(
    ("first", "last", "expected"),
    [
        (
            datetime(2023, 3, 16),
            datetime(2024, 11, 4),
            MonthRange(date(2023, 4, 1), 19),
        ),
        (
            datetime(2024, 1, 1, 23, 59),
            datetime(2024, 2, 29, 0, 0),
            MonthRange(date(2024, 1, 1), 2),
        ),
        (datetime(2024, 1, 2), datetime(2024, 1, 30), MonthRange(date(2024, 2, 1), 0)),
    ],
)
def test_complete_months(spark, first, last, expected):
    assert (
        get_complete_months(
            create_metadata_table(
                spark, [(first,), (None,), (last,)], "order_date timestamp_ntz"
            )
        )
        == expected
    )


def test_time_split_of_600_days_yields_468_train_and_118_test_rows(spark):
    start = datetime(2023, 3, 16)
    boundary_rows = [(1, start, None), (2, start + timedelta(599), None)]
    orders = create_metadata_table(
        spark,
        boundary_rows,
        "order_id bigint, order_date timestamp_ntz, order_total_clean decimal(18,2)",
    )
    daily_series = series.with_time_split(
        series.with_basic_features(series.build_target_series(orders))
    )
    rows = daily_series.filter("target = 'daily_orders'").collect()
    assert Counter(row.is_test for row in rows) == {False: 468, True: 118}
    assert min(row.order_day for row in rows if row.is_test) == date(2024, 7, 10)


def test_unsold_product_demand_cv_is_zero_in_portfolio_and_one_in_inventory(
    spark, tmp_path
):
    input_dir = datasets.write_tables(
        tmp_path,
        products=[{"product_id": 1}, {"product_id": 2}],
        shop_orders=[
            {"order_id": month, "order_date": datetime(2024, month, 9)}
            for month in (1, 3)
        ],
        order_items=[
            {"order_id": 1, "product_id": 1, "quantity": 2},
            {"order_id": 3, "product_id": 1, "quantity": 4},
        ],
    )
    assert collect_by_product(portfolio.xyz_classes(spark, input_dir), "demand_cv") == [
        1.0,
        0.0,
    ]
    assert collect_by_product(
        inventory.inventory_priority(spark, input_dir), "demand_cv"
    ) == [1.0, 1.0]


def test_classification_metrics_match_known_confusion_matrix(spark):
    confusion_counts = {
        (False, 0.2): 511,
        (False, 0.8): 92,
        (True, 0.2): 58,
        (True, 0.8): 143,
    }
    rows = [
        ("forest", case_id, *cell)
        for case_id, cell in enumerate(Counter(confusion_counts).elements())
    ]
    predictions = create_metadata_table(
        spark, rows, "model string, case_id int, actual boolean, probability double"
    )
    result = metrics.threshold_metrics(predictions, ["model"], 0.54).first()
    assert (result.precision, result.recall, result.f1) == pytest.approx(
        (0.6085, 0.7114, 0.6560), abs=5e-5
    )
    assert metrics.ranking_metrics(
        predictions, ["model"]
    ).first().roc_auc == pytest.approx(result.balanced_accuracy)
    counts_by_cutoff = {
        row.cut: (row.k, row.hits)
        for row in metrics.lift_at_cutoffs(
            predictions, ["model"], ["case_id"]
        ).collect()
    }
    assert counts_by_cutoff == {
        "top_10": (81, 0),
        "top_25": (201, 109),
        "positives": (201, 109),
    }


def test_every_portfolio_action(spark):
    # Revenue sums to 1,000: three A products (80%), three B (95%) and six C. The upper quartiles of margin and
    # discount are 9.25 and 0.0925; the lower quartiles of shelf life and revenue are 37.5 and 8.75.
    products = [
        (400, 0.01, 1, 120, 0.01, "Core product"),
        (250, 0.05, 2, 110, 0.02, "High-value volatile product"),
        (150, 0.12, 12, 10, 0.03, "High-value volatile product"),
        (60, 0.02, 11, 20, 0.04, "Growth candidate"),
        (50, 0.11, 9, 30, 0.05, "Shelf-life attention"),
        (40, 0.10, 3, 40, 0.06, "Standard management"),
        (12, 0.03, 10, 50, 0.07, "Low contribution"),
        (10, 0.04, 4, 60, 0.08, "Low contribution"),
        (9, 0.06, 5, 70, 0.12, "Low contribution"),
        (8, 0.07, 6, 80, 0.11, "Pricing review"),
        (6, 0.08, 7, 90, 0.09, "Low contribution"),
        (5, 0.09, 8, 100, 0.10, "Review candidate"),
    ]
    rows = [
        (product_id, 0.0, Decimal(revenue), *metric_values)
        for product_id, (revenue, *metric_values, _) in enumerate(products)
    ]
    schema = """
        product_id bigint, priority_score double, total_revenue decimal(18,2), demand_cv double,
        margin_percentage double, shelf_life_days int, discount_rate double
    """
    recommendations = portfolio.decide_portfolio(
        create_metadata_table(spark, rows, schema)
    )
    assert collect_by_product(recommendations, "recommended_action") == [
        action for *_, action in products
    ]


def test_every_inventory_action(spark):
    # Four A products, three B and five C. The four with the highest demand_cv are Z. A product is at risk of
    # spoilage if its damage rate is at least 0.0925 or its shelf life is at most 37.5 days.
    products = [
        (300, 0.12, 0.01, 120, 0, 0, "Critical control"),
        (200, 0.01, 0.12, 110, 0, 0, "Critical control"),
        (160, 0.02, 0.02, 10, 0, 0, "Critical control"),
        (140, 0.08, 0.09, 40, 5, 0, "High replenishment priority"),
        (60, 0.03, 0.11, 100, 5, 0, "Replenishment warning"),
        (50, 0.11, 0.03, 90, 0, 5, "Standard control"),
        (40, 0.04, 0.10, 80, 0, 0, "Monitor spoilage"),
        (14, 0.10, 0.04, 20, 0, 5, "Overstock risk"),
        (12, 0.09, 0.05, 30, 0, 0, "Low priority or rationalize"),
        (10, 0.05, 0.06, 70, 0, 0, "Standard control"),
        (8, 0.06, 0.07, 60, 5, 0, "Replenishment warning"),
        (6, 0.07, 0.08, 50, 0, 5, "Standard control"),
    ]
    rows = [
        (product_id, 0.0, Decimal(revenue), *metric_values)
        for product_id, (revenue, *metric_values, _) in enumerate(products)
    ]
    schema = """
        product_id bigint, priority_score double, total_revenue decimal(18,2), demand_cv double, damage_rate double,
        shelf_life_days int, stock_shortage_amount bigint, overstock_amount bigint
    """
    recommendations = inventory.decide_inventory(
        create_metadata_table(spark, rows, schema)
    )
    assert collect_by_product(recommendations, "recommended_action") == [
        action for *_, action in products
    ]


@pytest.mark.parametrize(
    ("criteria", "scores"),
    [
        (portfolio.CRITERIA, [0.50, 0.45, 0.40, 0.10, 0.10, 0.25]),
        (inventory.PRIORITY_CRITERIA, [0.35, 0.30, 0.30, 0.25, 0.00, 0.20]),
    ],
    ids=["portfolio", "inventory"],
)
def test_priority_scores_when_each_product_maximizes_one_criterion(
    spark, criteria, scores
):
    rows = [
        (
            product_id,
            *[7.0 * (product_id == criterion_index) for criterion_index in range(6)],
        )
        for product_id in range(6)
    ]
    products = create_metadata_table(
        spark,
        rows,
        ", ".join(
            [
                "product_id bigint",
                *[f"{criterion.column} double" for criterion in criteria],
            ]
        ),
    )
    assert collect_by_product(
        segments.with_priority_score(products, criteria), "priority_score"
    ) == pytest.approx(scores)
