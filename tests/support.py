"""Helpers for comparing Spark results with DuckDB queries and brute-force reference implementations."""

from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa

from retailspark.sources.schemas import SCHEMAS

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@contextmanager
def changed_settings(spark, options):
    """Temporarily override Spark session settings, restoring the previous values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in options}
    try:
        for key, value in options.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in reversed(original_conf.items()):
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_sql(statement, data_dir):
    """Run a DuckDB statement over the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            parquet_glob = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM read_parquet('{parquet_glob}')"
            )
        return pa.table(connection.sql(statement))


def sql_to_pandas(statement, data_dir):
    """Run a DuckDB statement and return a pandas DataFrame, casting decimals to floats."""
    return _arrow_to_pandas(run_sql(statement, data_dir))


def spark_to_pandas(df, *sort_cols):
    """Convert a Spark DataFrame to pandas, casting decimals to floats and sorting by ``sort_cols`` if given."""
    pandas_df = _arrow_to_pandas(df.toArrow())
    return (
        pandas_df.sort_values(list(sort_cols), ignore_index=True)
        if sort_cols
        else pandas_df
    )


def assert_matches_sql(df, statement, data_dir):
    """Assert that ``df`` matches the DuckDB result in columns, types and rows, within floating-point tolerance."""
    assert_same_rows(df.toArrow(), run_sql(statement, data_dir))


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables match, ignoring row order."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for actual_row, expected_row in zip(
        actual.select(exact_cols).to_pylist(), expected.select(exact_cols).to_pylist()
    ):
        assert actual_row == expected_row
    for name in float_cols:
        np.testing.assert_allclose(
            actual[name].to_numpy(), expected[name].to_numpy(), 1e-9, 1e-9, err_msg=name
        )


def read_report(output_dir, name):
    """Read a CSV report, concatenating its part files in filename order."""
    part_files = sorted((Path(output_dir) / name).glob("part-*.csv"))
    part_dfs = [pd.read_csv(path, float_precision="round_trip") for path in part_files]
    return pd.concat([df for df in part_dfs if len(df)] or part_dfs, ignore_index=True)


def list_reports(output_dir):
    """Return the names of the tables in ``output_dir``."""
    return {path.name for path in Path(output_dir).iterdir()}


def roc_auc(labels, scores):
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    is_positive = np.asarray(labels) == 1
    ranks = pd.Series(np.asarray(scores, float)).rank().to_numpy()
    n_positive = is_positive.sum()
    return (ranks[is_positive].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * (~is_positive).sum()
    )


def f1_score(labels, predictions):
    """Compute the F1 score of 0/1 predictions, returning 0 if there are no actual or predicted positives."""
    labels = np.asarray(labels) == 1
    predictions = np.asarray(predictions) == 1
    return 2 * (labels & predictions).sum() / max(labels.sum() + predictions.sum(), 1)


def _arrow_to_pandas(table):
    fields = [
        field.with_type(pa.float64()) if pa.types.is_decimal(field.type) else field
        for field in table.schema
    ]
    return table.cast(pa.schema(fields)).to_pandas()
