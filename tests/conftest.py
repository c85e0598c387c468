"""Shared Spark session and dataset fixtures."""

import os
from contextlib import ExitStack
from datetime import datetime
from pathlib import Path

import pytest

from retailspark.plans.delivery_sql import DELIVERY_FEATURES
from retailspark.session import build_session
from tests import datasets
from tests.support import changed_settings, sql_to_pandas


def sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark():
    options = {
        "spark.sql.shuffle.partitions": "8",
        # Use a DST time zone to expose timestamp arithmetic that depends on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        # As on a cluster, Python workers cannot import the library from the working directory.
        "spark.executorEnv.PYTHONSAFEPATH": "1",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny():
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def small():
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def medium():
    return sample_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return datasets.write_tables(
        tmp_path_factory.mktemp("awkward"), **datasets.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return datasets.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def ten_months(tmp_path_factory):
    """Write a dataset with enough history for two folds, both of which are test folds."""
    tables = datasets.make_edge_case_tables()
    early = [
        order
        for order in tables["shop_orders"]
        if (order["order_date"] or datetime.max) < datetime(2024, 10, 15)
    ]
    return datasets.write_tables(
        tmp_path_factory.mktemp("ten_months"), **tables | {"shop_orders": early}
    )


@pytest.fixture(scope="session")
def delivery_rows(small):
    return sql_to_pandas(DELIVERY_FEATURES, small).sort_values(
        "order_id", ignore_index=True
    )


@pytest.fixture
def settings(spark):
    """Override the Spark session config for one test."""
    with ExitStack() as stack:
        yield lambda options: stack.enter_context(changed_settings(spark, options))
