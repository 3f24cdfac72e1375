"""Analysis of the predictions logged by previous training runs."""

import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    explode,
    expr,
    inline,
    lit,
    map_from_arrays,
    pandas_udf,
    percentile_approx,
)

from kerbside.domain import CLASSES, FEATURES, SEED
from kerbside.functions.numbers import top_class
from kerbside.operators.metrics import confusion_matrix
from kerbside.operators.ranks import with_running_totals
from kerbside.operators.rows import unpivot_features, count_rows, deduplicate_by_key
from kerbside.runtime import ship_package

LOG_KEY = ("run_id", "model", "stage", "accident_id")

HAS_ACTUAL = f"actual IN {CLASSES}"
HAS_PREDICTED = f"predicted IN {CLASSES}"
HAS_VALID_LABELS = f"{HAS_ACTUAL} AND {HAS_PREDICTED}"
HAS_PROBABILITIES = " AND ".join(
    [f"array_size(probabilities) = {len(CLASSES)}"]
    + [f"get(probabilities, {code}) BETWEEN 0 AND 1" for code in CLASSES]
)


def deduplicate_log(log_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate log entries by `LOG_KEY`. Only the key and `columns` are shuffled."""
    return deduplicate_by_key(log_df.select(*LOG_KEY, *columns), LOG_KEY)


def judged(log_df: DataFrame, *stages: str) -> DataFrame:
    """Return deduplicated entries with a valid label and prediction, from all stages by default."""
    filtered_df = log_df.where(col("stage").isin(*stages)) if stages else log_df
    return deduplicate_log(
        filtered_df.where(HAS_VALID_LABELS), "fold", "actual", "predicted"
    )


def compare_predicted_to_top_class(
    log_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Count entries, and ties for the top probability, by predicted and most probable class."""
    non_max_count = "array_size(array_remove(probabilities, array_max(probabilities)))"
    entries_df = deduplicate_log(
        log_df.where(HAS_PREDICTED).where(HAS_PROBABILITIES),
        "predicted",
        top_class(col("probabilities")).alias("top_class"),
        expr(f"{non_max_count} < {len(CLASSES) - 1} AS is_tied"),
    )
    return entries_df.groupBy(*group_cols, "predicted", "top_class").agg(
        expr("count(*) AS n_rows"), expr("count_if(is_tied) AS tied_rows")
    )


def compute_pairwise_agreement(log_df: DataFrame) -> DataFrame:
    """Count agreements and correct predictions for each pair of models in one stage of a run.

    Collecting an accident's predictions into a set removes duplicates, leaving one per model.
    Accidents with the same set are aggregated first, so models are paired once per distinct set
    rather than once per accident.
    """
    prediction_sql = "struct(model, predicted, predicted = actual AS is_right)"
    per_accident_df = (
        log_df.where(HAS_VALID_LABELS)
        .groupBy("run_id", "accident_id")
        .agg(expr(f"sort_array(collect_set({prediction_sql})) AS verdicts"))
    )
    conditions = {
        "n_rows": "true",
        "same_class": "a.predicted = b.predicted",
        "both_right": "a.is_right AND b.is_right",
        "only_a_right": "a.is_right AND NOT b.is_right",
        "only_b_right": "NOT a.is_right AND b.is_right",
        "both_wrong": "NOT a.is_right AND NOT b.is_right",
    }
    return (
        count_rows(per_accident_df, ["run_id", "verdicts"])
        .selectExpr("*", "posexplode(verdicts) AS (position, a)")
        .selectExpr(
            "*", "explode(slice(verdicts, position + 2, array_size(verdicts))) AS b"
        )
        .groupBy("run_id", expr("a.model AS model_a"), expr("b.model AS model_b"))
        .agg(
            *(
                expr(f"sum(if({condition}, n_rows, 0)) AS {name}")
                for name, condition in conditions.items()
            )
        )
    )


def compute_errors_by_feature(
    entries_df: DataFrame, accidents_df: DataFrame
) -> DataFrame:
    """Compute entry count, accuracy and severity underestimates per model, feature and code.

    Entries are aggregated per accident before the join, so an accident that appears in many runs
    does not become a hot key.
    """
    count_cols = ["n_rows", "hits", "underrated"]
    per_accident_df = entries_df.groupBy("accident_id", "model").agg(
        expr("count(*) AS n_rows"),
        expr("count_if(predicted = actual) AS hits"),
        expr("count_if(predicted < actual) AS underrated"),
    )
    return (
        unpivot_features(
            per_accident_df.join(accidents_df, "accident_id"),
            FEATURES,
            ["model", *count_cols],
        )
        .groupBy("model", "feature", "code")
        .agg(
            expr("sum(n_rows) AS n_rows"),
            expr("sum(hits) / sum(n_rows) AS accuracy"),
            expr("sum(underrated) AS underrated"),
        )
    )


def compute_calibration_bins(
    log_df: DataFrame, group_cols: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Compute mean predicted probability and observed frequency per class and probability bin."""
    return (
        deduplicate_log(
            log_df.where(HAS_ACTUAL).where(HAS_PROBABILITIES), "actual", "probabilities"
        )
        .selectExpr(
            *group_cols, "actual", "posexplode(probabilities) AS (severity_index, p)"
        )
        .groupBy(
            *group_cols,
            "severity_index",
            expr(f"least(int(floor({n_bins} * p)), {n_bins - 1}) AS bin"),
        )
        .agg(
            expr("count(*) AS n_rows"),
            expr("avg(p) AS mean_probability"),
            expr("avg(int(actual = severity_index)) AS observed_share"),
        )
    )


def compute_ranking_metrics(log_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute exact ROC AUC and average precision per group and class.

    Entries are counted per distinct score. Both metrics are derived from the cumulative positives
    and negatives below each score, avoiding pairwise comparisons and single-task sorts.
    """
    class_group_cols = [*group_cols, "severity_index"]
    score_counts_df = (
        deduplicate_log(
            log_df.where(HAS_ACTUAL).where(HAS_PROBABILITIES), "actual", "probabilities"
        )
        .selectExpr(
            *group_cols,
            "actual",
            "posexplode(probabilities) AS (severity_index, score)",
        )
        .groupBy(*class_group_cols, "score")
        .agg(
            expr("count_if(actual = severity_index) AS yes"),
            expr("count_if(actual <> severity_index) AS no"),
        )
    )
    precision = (
        "(yes_total - yes_before) / (yes_total - yes_before + no_total - no_before)"
    )
    concordant_pairs = "sum(yes * (no_before + no / 2))"
    total_pairs = "double(sum(yes)) * sum(no)"
    return (
        with_running_totals(score_counts_df, class_group_cols, "score", ["yes", "no"])
        .groupBy(*class_group_cols)
        .agg(
            expr("sum(yes) AS positives"),
            expr("sum(no) AS negatives"),
            expr(f"try_divide({concordant_pairs}, {total_pairs}) AS roc_auc"),
            expr(
                f"try_divide(sum(yes * ({precision})), sum(yes)) AS average_precision"
            ),
        )
    )


def estimate_quantiles(
    df: DataFrame, group_cols: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of `value_col` per group using mergeable sketches (0.1% rank error)."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles_df = df.groupBy(*group_cols).agg(
        count("*").alias("n_rows"),
        percentile_approx(value_col, fractions, 1000).alias("quantiles"),
    )
    percentile_map = map_from_arrays(lit(list(percentiles)), "quantiles")
    return quantiles_df.select(
        "*", explode(percentile_map).alias("percentile", value_col)
    ).select(*group_cols, "percentile", "n_rows", value_col)


def compute_bootstrap_intervals(
    predictions_df: DataFrame,
    group_cols: Sequence[str],
    classes: Sequence[int],
    n_resamples: int = 4000,
    seed: int = SEED,
) -> DataFrame:
    """Compute accuracy and weighted F1 per group, with 95% bootstrap confidence intervals.

    Both metrics depend only on the confusion matrix, and resampling n rows is a multinomial draw
    over its cells. Spark computes the matrix, so the cost of a resample is independent of n.
    """
    ship_package(predictions_df.sparkSession)
    n_classes = len(classes)

    @pandas_udf(
        "array<struct<measure: string, score: double, low: double, high: double>>"
    )
    def compute_intervals(group_keys: pd.Series, matrices: pd.Series) -> pd.Series:
        return pd.Series(
            _bootstrap_confusion_matrix(
                counts.reshape(n_classes, n_classes),
                n_resamples,
                [seed, zlib.crc32(group_key.encode())],
            )
            for group_key, counts in zip(group_keys, matrices, strict=True)
        )

    return (
        confusion_matrix(predictions_df, group_cols, classes)
        .groupBy(*group_cols)
        .agg(
            expr("sum(n_rows) AS n_rows"),
            expr(
                "sort_array(collect_list(struct(actual, predicted, n_rows))).n_rows AS counts"
            ),
        )
        .withColumn(
            "intervals", compute_intervals(concat_ws("/", *group_cols), "counts")
        )
        .select("*", inline("intervals"))
        .select(*group_cols, "measure", "n_rows", "score", "low", "high")
    )


def _bootstrap_confusion_matrix(
    matrix: np.ndarray, n_resamples: int, seed: list[int]
) -> list[dict]:
    total = matrix.sum()
    resampled = np.random.default_rng(seed).multinomial(
        total, matrix.ravel() / total, n_resamples
    )
    matrices = np.concatenate([matrix[None], resampled.reshape(-1, *matrix.shape)])
    true_positives = matrices.diagonal(axis1=1, axis2=2)
    support = matrices.sum(axis=2)
    predicted_counts = matrices.sum(axis=1)
    f1 = 2 * true_positives / np.maximum(support + predicted_counts, 1)
    scores = {
        "accuracy": true_positives.sum(axis=1) / total,
        "f1": (f1 * support).sum(axis=1) / total,
    }
    return [
        {"measure": metric, "score": values[0], "low": low, "high": high}
        for metric, values in scores.items()
        for low, high in [np.quantile(values[1:], [0.025, 0.975])]
    ]
