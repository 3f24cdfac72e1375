"""Data for the five result charts, in a single long format that any plotting tool can read."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from kerbside.domain import Task
from kerbside.functions.literals import lookup
from kerbside.operators.metrics import (
    CLASS_METRICS,
    compute_class_scores,
    confusion_matrix,
    unpivot_metrics,
)
from kerbside.runtime import create_local_dataframe

CHART_COLUMNS = ("chart", "model", "category", "series", "value")


def rank_feature_importances(
    spark: SparkSession, importances: Mapping[str, float]
) -> DataFrame:
    """Rank features by ascending importance; `upper_tier` flags those at or above the median."""
    rows = [(name, i, 100 * importances[name]) for i, name in enumerate(importances)]
    return create_local_dataframe(
        spark, rows, "feature string, feature_no int, percent double"
    ).selectExpr(
        "*",
        "row_number() OVER (ORDER BY percent, feature_no) AS rank_no",
        "percent >= median(percent) OVER () AS upper_tier",
    )


def build_chart_data(
    task: Task,
    comparison_df: DataFrame,
    metrics: Sequence[str],
    counts_df: DataFrame,
    importances: Mapping[str, Mapping[str, float]],
    class_distribution_df: DataFrame,
) -> DataFrame:
    """Build (chart, model, category, series, value) rows; values are percentages or counts.

    `comparison_df` holds each model's `metrics`, and `counts_df` its prediction counts.
    `class_distribution_df` is the output of `compute_class_distribution`. Models with `importances`
    (the forests) also get the per-class chart.
    """

    def lookup_class_name(code_col: str) -> Column:
        return lookup(col(code_col), task.names, "bigint", "string")

    def build_chart(title: str, df: DataFrame, *columns: Column | str) -> DataFrame:
        return df.select(lit(title), *columns).toDF(*CHART_COLUMNS)

    all_label = lit("all")
    scores_df = unpivot_metrics(comparison_df, ["model"], metrics)
    confusion_df = confusion_matrix(counts_df, ["model"], task.classes, "n_rows")
    forest_counts_df = counts_df.filter(col("model").isin(list(importances)))
    per_class_df = unpivot_metrics(
        compute_class_scores(forest_counts_df, ["model"], task.classes, "n_rows"),
        ["model", "label"],
        CLASS_METRICS,
    )
    importance_df = create_local_dataframe(
        counts_df.sparkSession,
        [
            (model, feature, "percent", 100 * importance)
            for model, feature_importances in importances.items()
            for feature, importance in feature_importances.items()
        ],
        "model string, feature string, series string, percent double",
    )
    distribution_df = class_distribution_df.selectExpr(
        "label",
        "stack(2, 'count', double(n_rows), 'percent', percent) AS (series, value)",
    )
    chart_dfs = [
        build_chart("comparison", scores_df, "model", all_label, "measure", "percent"),
        build_chart(
            "confusion",
            confusion_df,
            "model",
            lookup_class_name("actual"),
            lookup_class_name("predicted"),
            "n_rows",
        ),
        build_chart(
            "per_class",
            per_class_df,
            "model",
            lookup_class_name("label"),
            "measure",
            "percent",
        ),
        build_chart("importance", importance_df, "*"),
        build_chart(
            "distribution",
            distribution_df,
            all_label,
            lookup_class_name("label"),
            "series",
            "value",
        ),
    ]
    return reduce(DataFrame.unionByName, chart_dfs)
