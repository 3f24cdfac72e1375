"""Expressions for computing and formatting counts, ratios and class probabilities."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    array_position,
    bround,
    coalesce,
    expr,
    format_string,
    lit,
    try_divide,
    when,
)


def as_doubles(columns: Iterable[str]) -> list[Column]:
    return [expr(f"double({name}) AS {name}") for name in columns]


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def weighted_count_if(condition: str, weight: str) -> str:
    """Build SQL that sums `weight` over rows matching `condition`, returning 0 for empty input."""
    return f"coalesce(sum(if({condition}, {weight}, 0)), 0)"


def top_class(probabilities: Column) -> Column:
    """Return the zero-based argmax of the probabilities, breaking ties by lowest index."""
    return (array_position(probabilities, array_max(probabilities)) - 1).cast("int")


def probability_percent(probability: Column) -> Column:
    """Convert a probability to a percentage, rounded half-even to one decimal place."""
    return bround(probability * 100, 1)


def percent_text(fraction: Column) -> Column:
    """Format a fraction as a percentage for result tables, such as '91.50%', preserving nulls."""
    return when(fraction.isNotNull(), format_string("%.2f%%", fraction * 100))


def probability_columns(probabilities: str, class_names: Iterable[str]) -> list[Column]:
    """Expand a class-ordered array into one column per class: p_slight, p_serious and so on."""
    return [
        expr(f"{probabilities}[{index}] AS p_{name.lower()}")
        for index, name in enumerate(class_names)
    ]
