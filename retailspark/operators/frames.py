"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from retailspark.functions.numeric import snap_to_zero


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def aggregate_for_skew_join(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by ``keys`` so that the result can be joined back to data with skewed keys.

    Spark splits a skewed join only if it shuffles both sides for that join. Also grouping by the keys' hash
    leaves the groups unchanged, but prevents the join from reusing this aggregation's partitioning.
    """
    return (
        df.groupBy(*keys, F.hash(*keys).alias("_hash")).agg(*aggregates).drop("_hash")
    )


def zero_out_rounding_noise(df: DataFrame) -> DataFrame:
    """Replace near-zero floating-point noise with 0 in every double column."""
    return df.withColumns(
        {name: snap_to_zero(name) for name, dtype in df.dtypes if dtype == "double"}
    )


def create_metadata_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of run metadata, such as model parameters, whose size is known to the optimizer."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
