"""Feature encoding: standard scaling for numeric columns and sparse one-hot encoding for categorical columns.

An encoded row has a ``features`` struct of ``numbers`` and ``codes``. There is one code per categorical column:
the index of its active indicator among all indicators. A category not seen in training gets the index one past
the last, and sets no indicator. Row size is therefore independent of column cardinality.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    expr,
    get,
    lit,
    struct,
    when,
)

from retailspark.functions.numeric import divide_or_null
from retailspark.operators.frames import create_metadata_table
from retailspark.operators.orders import UNKNOWN
from retailspark.session import run_concurrently

# Models have one weight per category. Columns above this cardinality are rejected, never truncated.
MAX_TEXT_VALUES = 1_000_000


@dataclass(frozen=True)
class StandardScaler:
    """Standardizes by mean and population standard deviation. Constant columns are only centred."""

    names: Sequence[str]
    means: Sequence[float]
    scales: Sequence[float]

    @classmethod
    def fit(cls, df: DataFrame, names: Sequence[str]) -> StandardScaler:
        """Compute the mean and scale of all columns in a single pass."""
        stat_exprs = [
            [f"{agg}(double(`{name}`))" for agg in ("min", "max", "avg", "stddev_pop")]
            for name in names
        ]
        stats = df.selectExpr(
            *[f"array({', '.join(exprs)})" for exprs in stat_exprs]
        ).first()
        moments = [
            (minimum or 0.0, 1.0) if minimum == maximum else (mean, stddev or 1.0)
            for minimum, maximum, mean, stddev in stats
        ]
        return cls(tuple(names), *zip(*moments))

    @classmethod
    def identity(cls, names: Sequence[str]) -> StandardScaler:
        """Return a no-op scaler that keeps the original units, for interpretable models."""
        return cls(tuple(names), (0.0,) * len(names), (1.0,) * len(names))

    def columns(self) -> list[Column]:
        """Return the standardized column expressions."""
        moments = zip(self.names, self.means, self.scales)
        return [
            expr(f"(double(`{name}`) - {mean!r}D) / {scale!r}D")
            for name, mean, scale in moments
        ]


@dataclass(frozen=True)
class OneHotEncoder:
    """One-hot encodes a categorical column. Nulls map to 'Unknown', and unseen categories encode as all zeros."""

    column: str
    values: Sequence[str]

    @classmethod
    def fit(cls, df: DataFrame, column: str) -> OneHotEncoder:
        """Collect the distinct categories, sorted by code point."""
        categories = (
            df.select(coalesce(column, lit(UNKNOWN)))
            .distinct()
            .limit(MAX_TEXT_VALUES + 1)
            .toArrow()[0]
        )
        if len(categories) > MAX_TEXT_VALUES:
            raise ValueError(
                f"The column '{column}' has more than {MAX_TEXT_VALUES:,} values, too many for a model."
            )
        return cls(column, tuple(sorted(categories.to_pylist())))

    @property
    def names(self) -> list[str]:
        """The name of each indicator."""
        return [f"{self.column}={value}" for value in self.values]


@dataclass(frozen=True)
class FeatureEncoder:
    """Builds feature vectors of standardized numeric features followed by one-hot indicators."""

    scaler: StandardScaler
    indicators: Sequence[OneHotEncoder]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str],
        standardize: bool = True,
    ) -> FeatureEncoder:
        """Fit the scaler and the one-hot encoders on training data."""
        scaler, *encoders = run_concurrently(
            df.sparkSession,
            lambda: (
                StandardScaler.fit(df, numeric_cols)
                if standardize
                else StandardScaler.identity(numeric_cols)
            ),
            *[partial(OneHotEncoder.fit, df, column) for column in categorical_cols],
        )
        return cls(scaler, encoders)

    @classmethod
    def from_dict(cls, data: dict) -> FeatureEncoder:
        """Rebuild an encoder from its ``dataclasses.asdict`` form."""
        return cls(
            StandardScaler(**data["scaler"]),
            [OneHotEncoder(**entry) for entry in data["indicators"]],
        )

    @property
    def names(self) -> list[str]:
        """The name of each feature."""
        return [
            name
            for transformer in (self.scaler, *self.indicators)
            for name in transformer.names
        ]

    @property
    def sources(self) -> list[tuple[str, str | None]]:
        """The source column and category of each feature. The category is None for numeric features."""
        categorical_sources = [
            (encoder.column, value)
            for encoder in self.indicators
            for value in encoder.values
        ]
        return [(name, None) for name in self.scaler.names] + categorical_sources

    @property
    def n_numbers(self) -> int:
        """The number of numeric features, which come first in the feature vector."""
        return len(self.scaler.names)

    @property
    def n_indicators(self) -> int:
        """The number of indicator features. This is also the code for an unseen category."""
        return sum(len(encoder.values) for encoder in self.indicators)

    @property
    def code_ranges(self) -> list[range]:
        """The range of codes for each categorical column."""
        offsets = accumulate(
            (len(encoder.values) for encoder in self.indicators), initial=0
        )
        return [range(*bounds) for bounds in pairwise(offsets)]

    def value(self, feature_index: Column) -> Column:
        """Return the value of the feature at ``feature_index`` in an encoded row."""
        is_set = array_contains("features.codes", feature_index - self.n_numbers).cast(
            "double"
        )
        return when(
            feature_index < self.n_numbers, get("features.numbers", feature_index)
        ).otherwise(is_set)

    def encode(self, df: DataFrame, *keep_cols: Column | str) -> DataFrame:
        """Return ``keep_cols`` and the encoded ``features`` struct for each row."""
        codes = []
        for encoder, code_range in zip(self.indicators, self.code_ranges):
            value_col = f"_{encoder.column}_value"
            code_col = f"_{encoder.column}_code"
            lookup = create_metadata_table(
                df.sparkSession,
                zip(encoder.values, code_range),
                f"{value_col} string, {code_col} int",
            )
            df = df.join(
                lookup, coalesce(encoder.column, lit(UNKNOWN)) == col(value_col), "left"
            )
            codes.append(coalesce(code_col, lit(self.n_indicators)))
        fields = array(*self.scaler.columns()).alias("numbers"), array(*codes).cast(
            "array<int>"
        ).alias("codes")
        return df.select(*keep_cols, struct(*fields).alias("features"))


def balanced_class_weight(label_col: str, n_rows: int, n_positive: int) -> Column:
    """Return a sample weight that gives both classes the same total weight."""
    class_size = when(col(label_col) == 1, float(n_positive)).otherwise(
        float(n_rows - n_positive)
    )
    return divide_or_null(lit(n_rows), 2 * class_size)
