"""Classification metrics per group of predictions.

Predictions hold class labels in `actual` and `predicted`. For pre-aggregated input, `weight` names
the count column. Map-side aggregation reduces each group to a few sums, so skewed groups add no
extra cost. Division by zero returns 0.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, inline, lit

from kerbside.domain import METRICS
from kerbside.functions.literals import lookup
from kerbside.functions.numbers import weighted_count_if

CLASS_METRICS = ("precision", "recall", "f1")

# Aggregates over the output of `compute_class_scores`. Support-weighted recall equals accuracy.
_ACCURACY = "coalesce(try_divide(sum(hits), sum(support)), 0D)"
_WEIGHTED_METRICS = {
    "precision": "coalesce(try_divide(sum(precision * support), sum(support)), 0D)",
    "recall": _ACCURACY,
    "f1": "coalesce(try_divide(sum(f1 * support), sum(support)), 0D)",
}


def confusion_matrix(
    predictions_df: DataFrame,
    group_cols: Sequence[str],
    classes: Sequence[int],
    weight: str = "1",
) -> DataFrame:
    """Compute `n_rows` for every pair of actual and predicted class, including zero counts."""
    count_exprs = (
        f"""struct({actual} AS actual, {predicted} AS predicted,
                   {weighted_count_if(f"actual = {actual} AND predicted = {predicted}", weight)} AS n_rows)"""
        for actual in classes
        for predicted in classes
    )
    wide_df = predictions_df.groupBy(*group_cols).agg(
        expr(f"array({', '.join(count_exprs)}) AS cells")
    )
    return wide_df.select(*group_cols, inline("cells"))


def one_vs_rest_flags(predictions_df: DataFrame, classes: Sequence[int]) -> DataFrame:
    """Explode each prediction into one row per class `label`, with boolean one-vs-rest flags."""
    return predictions_df.withColumn("label", explode(lit(list(classes)))).selectExpr(
        "*", "actual = label AS is_actual", "predicted = label AS is_predicted"
    )


def compute_class_scores(
    predictions_df: DataFrame,
    group_cols: Sequence[str],
    classes: Sequence[int],
    weight: str = "1",
) -> DataFrame:
    """Compute per-class support, predictions, hits, precision, recall and f1, and group n_rows."""
    count_exprs = (
        f"""struct({code} AS label,
                   {weighted_count_if(f"actual = {code}", weight)} AS support,
                   {weighted_count_if(f"predicted = {code}", weight)} AS predictions,
                   {weighted_count_if(f"actual = {code} AND predicted = {code}", weight)} AS hits)"""
        for code in classes
    )
    return (
        predictions_df.groupBy(*group_cols)
        .agg(
            expr(f"{weighted_count_if('true', weight)} AS n_rows"),
            expr(f"array({', '.join(count_exprs)}) AS tallies"),
        )
        .selectExpr(*group_cols, "n_rows", "inline(tallies)")
        .selectExpr(
            "*",
            f"{_safe_divide_sql('hits', 'predictions')} AS precision",
            f"{_safe_divide_sql('hits', 'support')} AS recall",
            f"{_safe_divide_sql('2 * hits', 'predictions + support')} AS f1",
        )
    )


def compute_overall_scores(
    scores_df: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate `compute_class_scores` output to n_rows, accuracy and support-weighted metrics."""
    return scores_df.groupBy(*group_cols).agg(
        expr("sum(support) AS n_rows"),
        expr(f"{_ACCURACY} AS accuracy"),
        *(expr(f"{_WEIGHTED_METRICS[metric]} AS {metric}") for metric in CLASS_METRICS),
        *extra_aggs,
    )


def classification_report(
    scores_df: DataFrame, group_cols: Sequence[str], class_names: Mapping[int, str]
) -> DataFrame:
    """Build a `report` array of class rows, accuracy and averages from `compute_class_scores`."""
    metrics_sql = ", ".join(CLASS_METRICS)
    macro_sql = ", ".join(f"avg({metric}) AS {metric}" for metric in CLASS_METRICS)
    weighted_sql = ", ".join(
        f"{_WEIGHTED_METRICS[metric]} AS {metric}" for metric in CLASS_METRICS
    )
    report_sql = f"""
        concat(
            sort_array(collect_list(
                struct(label, struct(row_name, {metrics_sql}, support) AS line))).line,
            array(struct('accuracy' AS row_name, double(NULL) AS precision, double(NULL) AS recall,
                         {_ACCURACY} AS f1, sum(support) AS support),
                  struct('macro avg' AS row_name, {macro_sql}, sum(support) AS support),
                  struct('weighted avg' AS row_name, {weighted_sql}, sum(support) AS support)))"""
    named_df = scores_df.withColumn(
        "row_name", lookup(col("label"), class_names, "bigint", "string")
    )
    return named_df.groupBy(*group_cols).agg(expr(f"{report_sql} AS report"))


def compute_fold_accuracy(
    predictions_df: DataFrame, group_cols: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Compute `n_rows` and `accuracy` per fold, excluding rows with a null fold."""
    return (
        predictions_df.filter("fold IS NOT NULL")
        .groupBy(*group_cols, "fold")
        .agg(
            expr(f"sum({weight}) AS n_rows"),
            expr(
                f"{_safe_divide_sql(weighted_count_if('actual = predicted', weight), f'sum({weight})')} AS accuracy"
            ),
        )
    )


def summarize_cv_scores(folds_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the unweighted mean and range of `compute_fold_accuracy` over the available folds."""
    return folds_df.groupBy(*group_cols).agg(
        expr("int(count(*)) AS folds"),
        expr("sum(n_rows) AS n_rows"),
        expr("avg(accuracy) AS cv_accuracy"),
        expr("min(accuracy) AS min_accuracy"),
        expr("max(accuracy) AS max_accuracy"),
    )


def compare_models(
    scores_df: DataFrame, folds_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return the five published metrics to four decimal places, with `test_rows` and `cv_rows`.

    `scores_df` is the output of `compute_class_scores` on the holdout set. `folds_df` is the output
    of `compute_fold_accuracy` and may have no rows for some models.
    """
    holdout_df = compute_overall_scores(scores_df, group_cols).withColumnRenamed(
        "n_rows", "test_rows"
    )
    cv_df = summarize_cv_scores(folds_df, group_cols).withColumnRenamed(
        "n_rows", "cv_rows"
    )
    return holdout_df.join(cv_df, list(group_cols), "left").selectExpr(
        *group_cols,
        "test_rows",
        "cv_rows",
        *(f"bround({name}, 4) AS {name}" for name in METRICS),
    )


def unpivot_metrics(
    scores_df: DataFrame, id_cols: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Unpivot metric columns into (measure, share, percent) rows, dropping null metrics."""
    long_df = scores_df.unpivot(list(id_cols), list(metrics), "measure", "share")
    return long_df.filter("share IS NOT NULL").withColumn("percent", col("share") * 100)


def _safe_divide_sql(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"
