"""Additive risk rule that maps accident conditions to severity.

Every term is a multiple of 1/180 of a risk unit. Terms are summed as integer points so that
floating-point error cannot misclassify a score that falls exactly on a threshold.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

POINTS_PER_RISK = 180

# Binary indicators, encoded as 1 or 0.
INDICATORS = {
    "dark_lit": "int(light_condition = 1)",
    "dark_unlit": "int(light_condition = 2)",
    "late_night": "int(hour_of_day >= 0 AND hour_of_day <= 5)",
    "no_seatbelt": "(1L - seatbelt_worn)",
}

# Points contributed by each feature. 64-bit arithmetic avoids overflow on out-of-range codes.
TERMS = {
    "hour_of_day": f"117L * {INDICATORS['late_night']}",
    "speed_limit_kmh": "7L * (speed_limit_kmh - 30L)",
    "weather_condition": "108L * weather_condition",
    "road_type": "36L * road_type",
    "light_condition": f"99L * {INDICATORS['dark_lit']} + 198L * {INDICATORS['dark_unlit']}",
    "number_of_vehicles": "54L * (number_of_vehicles - 1L)",
    "alcohol_involved": "324L * alcohol_involved",
    "seatbelt_worn": f"252L * {INDICATORS['no_seatbelt']}",
    "road_surface": "99L * road_surface",
}

# Minimum risk scores for the Serious and Fatal classes, respectively.
RISK_CUTS = (3.0, 5.5)
POINT_CUTS = tuple(int(threshold * POINTS_PER_RISK) for threshold in RISK_CUTS)


def indicator_terms(indicators: Mapping[str, str] = INDICATORS) -> list[Column]:
    """Return one aliased column per indicator, null where its source feature is null."""
    return [expr(f"{condition} AS {name}") for name, condition in indicators.items()]


def risk_points(terms: Mapping[str, str] = TERMS) -> Column:
    """Sum the risk terms, returning null if any feature is null."""
    return expr(" + ".join(terms.values()))


def risk_score(terms: Mapping[str, str] = TERMS, noise: Column | None = None) -> Column:
    """Convert risk points to a risk score, adding `noise` if provided."""
    risk = risk_points(terms) / POINTS_PER_RISK
    return risk if noise is None else risk + noise


def severity_bucket(score: Column, thresholds: Sequence[float]) -> Column:
    """Return the number of thresholds that the score meets or exceeds, preserving nulls."""
    return sum((score >= threshold).cast("int") for threshold in thresholds)


def rule_class() -> Column:
    """Return the severity class predicted by the risk rule without noise."""
    return severity_bucket(risk_points(), POINT_CUTS)
