"""Helpers that express ordered business rules as a single CASE expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, when

RuleResult = Column | str | float | None

# The delivery statuses that count as late.
DELAYED_STATUSES = ("Slightly Delayed", "Significantly Delayed")


def case_when(
    *rules: tuple[Column, RuleResult], otherwise: RuleResult = None
) -> Column:
    """Return the value of the first matching (condition, value) rule. Null conditions are treated as false."""
    case_expr = when(*rules[0])
    for condition, value in rules[1:]:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(otherwise)


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, otherwise 0."""
    return when(condition, 1).otherwise(0)


def delayed_flag(status_col: str = "delivery_status") -> Column:
    """Return 1 if the order was delivered late, otherwise 0."""
    return flag(col(status_col).isin(*DELAYED_STATUSES))


def score_level(
    score: Column, high_cutoff: Column | float, medium_cutoff: Column | float
) -> Column:
    """Bucket a score into 'High', 'Medium' or 'Low', using the cutoffs as inclusive lower bounds."""
    return case_when(
        (score >= high_cutoff, "High"),
        (score >= medium_cutoff, "Medium"),
        otherwise="Low",
    )
