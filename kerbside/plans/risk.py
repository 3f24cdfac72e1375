"""Rule-based risk scoring queries over the accident register."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbside.domain import ACCIDENTS, CLASSES, LABEL
from kerbside.functions import risk
from kerbside.operators.metrics import CLASS_METRICS, compute_class_scores
from kerbside.operators.risk_analysis import (
    compute_quantile_thresholds,
    summarize_risk_terms,
)
from kerbside.sources.tables import read_dimension, read_table

# Percentage of accidents below each class threshold for an 80/15/5 class distribution.
TARGET_PERCENTILES = {"Serious": 80, "Fatal": 95}


def risk_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each accident's risk indicators, risk score and rule-based class."""
    return read_table(spark, sf_dir, "accidents").select(
        "accident_id",
        *risk.indicator_terms(),
        risk.risk_points().alias("points"),
        risk.risk_score().alias("risk"),
        risk.rule_class().alias("rule_class"),
    )


def risk_term_breakdown(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean and variance of each feature's risk contribution by class."""
    return summarize_risk_terms(read_table(spark, sf_dir, "accidents"))


def risk_cuts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute target-percentile thresholds and the share of rows below the configured ones."""
    targets = zip(TARGET_PERCENTILES.items(), risk.POINT_CUTS, strict=True)
    boundaries = {
        name: (percentile, threshold) for (name, percentile), threshold in targets
    }
    return compute_quantile_thresholds(
        read_table(spark, sf_dir, "accidents"), boundaries
    )


def rule_baseline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute per-class metrics for the noise-free risk rule, as a baseline for trained models."""
    predictions_df = ACCIDENTS.usable(read_table(spark, sf_dir, "accidents")).select(
        col(LABEL).alias("actual"), risk.rule_class().alias("predicted")
    )
    return (
        compute_class_scores(predictions_df, [], CLASSES)
        .withColumnRenamed("label", "severity_index")
        .join(
            read_dimension(spark, sf_dir, "severity_classes"), "severity_index", "left"
        )
        .select(
            "severity_index",
            "severity",
            "support",
            "predictions",
            "hits",
            *CLASS_METRICS,
        )
    )
