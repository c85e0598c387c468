"""Numeric expressions that safely handle nulls, division by zero and constant columns."""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    exp,
    expr,
    greatest,
    least,
    lit,
    log1p,
    split,
    try_divide,
)

from retailspark.sources.schemas import MONEY_TYPE

ColumnOrName = Column | str

# Decimal places used to compare computed ratios, so floating-point error cannot break a tie.
TIE_DECIMALS = 9
# Magnitudes below this threshold are treated as floating-point error.
ZERO_TOLERANCE = 1e-9


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def as_double(value: ColumnOrName) -> Column:
    """Cast the value to double."""
    return as_column(value).cast("double")


def as_money(value: ColumnOrName) -> Column:
    """Cast the value to ``MONEY_TYPE``, an exact decimal with cent precision."""
    return as_column(value).cast(MONEY_TYPE)


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to integer cents, which Spark sums exactly and much faster than decimals."""
    return (as_column(amount) * 100).cast("bigint")


def from_cents(cents: ColumnOrName) -> Column:
    """Convert integer cents to a decimal amount."""
    return as_money(as_column(cents) * Decimal("0.01"))


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace nulls with 0."""
    return coalesce(value, lit(0))


def divide_or_null(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null if the denominator is zero."""
    return try_divide(as_double(numerator), as_double(denominator))


def divide_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning 0 if the denominator is zero or either operand is null."""
    return zero_if_null(divide_or_null(numerator, denominator))


def floor_at_zero(value: ColumnOrName) -> Column:
    """Replace negative values and nulls with 0."""
    return greatest(value, lit(0))


def clip_to_unit(value: ColumnOrName) -> Column:
    """Clip the value to [0, 1]."""
    return least(floor_at_zero(value), lit(1))


def log_scale(value: ColumnOrName) -> Column:
    """Apply ln(1 + x) to compress the long tail of sales data, treating negative values as 0."""
    return log1p(floor_at_zero(as_double(value)))


def min_max_scale(
    value: ColumnOrName, min_value: float | None, max_value: float | None
) -> Column:
    """Min-max scale the value to [0, 1] using the given bounds; return 0 if they are equal."""
    if min_value == max_value:
        return lit(0.0)
    return (as_double(value) - min_value) / (max_value - min_value)


def round_for_ranking(value: ColumnOrName) -> Column:
    """Round to ``TIE_DECIMALS`` places for rank and quartile comparisons."""
    return F.round(value, TIE_DECIMALS)


def snap_to_zero(col_name: str) -> Column:
    """Replace near-zero floating-point error in a double column, such as sin(pi), with exactly 0."""
    return expr(f"if(abs(`{col_name}`) < {ZERO_TOLERANCE}, 0D, `{col_name}`)")


def sigmoid(log_odds: ColumnOrName) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + exp(-as_column(log_odds)))


def double_array(values: Iterable[float]) -> Column:
    """Build a constant array of doubles, passed to Spark as a single literal regardless of its length."""
    serialized = ",".join(repr(float(value)) for value in values)
    return (split(lit(serialized), ",") if serialized else array()).cast(
        "array<double>"
    )


def checksum(hashes: ColumnOrName) -> Column:
    """Aggregate row hashes or partial checksums into an exact sum that ignores row order but counts duplicates."""
    return F.sum(as_column(hashes).cast("decimal(38,0)"))


def array_sum(values: ColumnOrName) -> Column:
    """Sum an array of doubles in element order."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def midpoint_quantile_levels(n_bins: int) -> Column:
    """Return the quantile levels at the midpoints of ``n_bins`` equal-probability bins."""
    return expr(
        f"array({', '.join(f'{(index + 0.5) / n_bins!r}D' for index in range(n_bins))})"
    )
