"""Exact running totals, ranks and quantiles for groups of any size.

A window over a whole table, or over a heavily skewed group, runs in a single task. These
operators range-partition by the sort order instead, so each task processes part of a group and
applies an offset computed from the totals of the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    floor,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from retailspark.functions.numeric import ColumnOrName, as_double, zero_if_null
from retailspark.session import broadcast_if_small, materialize


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    sum_exprs: Mapping[str, ColumnOrName],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a running total ``<name>`` and a group total ``<name>_total`` for each entry in ``sum_exprs``.

    ``order_by`` must be unique within a group, which also spreads heavily tied values across partitions.
    The ``by`` columns must not be null.
    """
    return _SortedPartitions(df, order_by, by).with_running_totals(sum_exprs)


def with_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``<name>``, the 1-based row number within each group, and ``<name>_total``, the group's row count."""
    return _SortedPartitions(df, order_by, by).with_row_number(name)


def with_best_flag(
    df: DataFrame, order_by: Sequence[ColumnOrName], by: Sequence[str]
) -> DataFrame:
    """Add ``is_best``, true for the first row of each group. Suitable for small groups only."""
    return df.withColumn(
        "is_best", F.row_number().over(Window.partitionBy(*by).orderBy(*order_by)) == 1
    )


class Distribution:
    """Exact distributions of several measures, computed in a single pass. Nulls are ignored.

    Values are aggregated into counts before sorting, so a heavily skewed value becomes a single row.
    For pre-aggregated input, ``frequency`` gives the number of observations each row represents.
    """

    def __init__(
        self,
        df: DataFrame,
        measures: Mapping[str, ColumnOrName],
        by: Sequence[str] = (),
        frequency: Column | None = None,
    ):
        self._by = list(by)
        self._measures = {name: as_double(expr) for name, expr in measures.items()}
        counts = (
            df.withColumns(
                {
                    **self._measures,
                    "_copies": lit(1) if frequency is None else frequency,
                }
            )
            .unpivot([*by, "_copies"], list(measures), "measure", "_value")
            .filter(col("_value").isNotNull())
            .groupBy(*by, "measure", "_value")
            .agg(F.sum("_copies").alias("ties"))
        )
        self._steps = with_running_totals(
            counts, ["_value"], {"rows": "ties"}, [*by, "measure"]
        )

    def quantiles(self, levels: Mapping[str, float]) -> DataFrame:
        """Return one row per group and ``measure``, with a linearly interpolated quantile per named level."""
        columns = [
            _interpolated_quantile(level).alias(name) for name, level in levels.items()
        ]
        return self._steps.groupBy(*self._by, "measure").agg(*columns)

    def quantile_values(self, *levels: float) -> list[dict[str, float | None]]:
        """Collect ungrouped quantiles as one dict per level, keyed by measure; None if a measure has no values."""
        if self._by:
            raise ValueError("Quantiles per group are a table; use quantiles().")
        named_levels = {f"level_{index}": level for index, level in enumerate(levels)}
        rows = self.quantiles(named_levels).collect()
        return [
            dict.fromkeys(self._measures) | {row.measure: row[name] for row in rows}
            for name in named_levels
        ]

    def with_percentile(self, df: DataFrame, measure: str, name: str) -> DataFrame:
        """Add each row's percentile rank (ascending rank / row count), using the average rank for ties."""
        average_rank = col("rows") - (col("ties") - 1) / 2
        percentiles = self._steps.filter(col("measure") == measure).select(
            *self._by, "_value", (average_rank / col("rows_total")).alias(name)
        )
        keyed = df.withColumn("_value", self._measures[measure])
        return keyed.join(percentiles, [*self._by, "_value"], "left").drop("_value")


class _SortedPartitions:
    """Range-partitioned, sorted rows tagged with a partition id and a sequential position within the partition."""

    def __init__(
        self, df: DataFrame, order_by: Sequence[ColumnOrName], by: Sequence[str]
    ):
        id_cols = {
            "_whole": lit(0),
            "_slice": spark_partition_id(),
            "_position": monotonically_increasing_id(),
        }
        sorted_df = df.repartitionByRange(*by, *order_by).sortWithinPartitions(
            *by, *order_by
        )
        # Range boundaries are sampled, so materialize to give both downstream plans the same partitions.
        self._rows = materialize(sorted_df.withColumns(id_cols))
        self._columns = df.columns
        self._group = list(by) or ["_whole"]
        self._key = [*self._group, "_slice"]
        self._n_slices = self._rows.rdd.getNumPartitions()

    def with_running_totals(self, sum_exprs: Mapping[str, ColumnOrName]) -> DataFrame:
        partition_window = Window.partitionBy(*self._key)
        running_window = partition_window.orderBy("_position").rowsBetween(
            Window.unboundedPreceding, 0
        )
        running_sums = {
            name: F.sum(expr).over(running_window) for name, expr in sum_exprs.items()
        }
        if self._n_slices <= 1:
            # Spark has coalesced a small table into a single partition, so no offsets are needed.
            totals = {
                f"{name}_total": F.sum(expr).over(partition_window)
                for name, expr in sum_exprs.items()
            }
            result = self._rows.withColumns(running_sums | totals)
        else:
            adjusted_sums = {
                name: col(name) + col(f"_before_{name}") for name in sum_exprs
            }
            partial_sums = self._rows.repartitionById(
                self._n_slices, "_slice"
            ).withColumns(running_sums)
            result = partial_sums.join(self._offsets(sum_exprs), self._key).withColumns(
                adjusted_sums
            )
        return result.select(
            *self._columns, *sum_exprs, *[f"{name}_total" for name in sum_exprs]
        )

    def with_row_number(self, name: str) -> DataFrame:
        """Derive row numbers from positions and offsets, avoiding the extra shuffle that running totals need."""
        if self._n_slices <= 1:
            return self.with_running_totals({name: lit(1)})
        row_number = (
            col(f"_before_{name}") + col("_position") - col("_first_position") + 1
        )
        joined = self._rows.join(self._offsets({name: lit(1)}), self._key)
        return joined.select(*self._columns, row_number.alias(name), f"{name}_total")

    def _offsets(self, sum_exprs: Mapping[str, ColumnOrName]) -> DataFrame:
        partition_totals = self._rows.groupBy(*self._key).agg(
            F.min("_position").alias("_first_position"),
            *[F.sum(expr).alias(name) for name, expr in sum_exprs.items()],
        )
        # Both windows process at most one row per shuffle partition for each group.
        group_window = Window.partitionBy(*self._group)
        preceding_window = group_window.orderBy("_slice").rowsBetween(
            Window.unboundedPreceding, -1
        )
        offsets = partition_totals.select(
            *self._key,
            "_first_position",
            *[
                zero_if_null(F.sum(name).over(preceding_window)).alias(
                    f"_before_{name}"
                )
                for name in sum_exprs
            ],
            *[
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in sum_exprs
            ],
        )
        return broadcast_if_small(offsets)


def _interpolated_quantile(level: float) -> Column:
    # Use decimal arithmetic: floating-point error can push a position such as 0.9 * n just off an integer.
    position = lit(Decimal(str(level))) * (col("rows_total") - 1)
    lower = F.min(when(col("rows") > floor(position), col("_value")))
    upper = F.min(when(col("rows") > ceil(position), col("_value")))
    return lower + F.max((position - floor(position)).cast("double")) * (upper - lower)
