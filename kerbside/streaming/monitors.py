"""Streaming aggregations, built from the same operators as their batch counterparts.

No watermark is set, so a row counts toward its event-time hour or day however late it arrives.
Rows are deduplicated by id, which distributes state evenly, and partial aggregation within each
task prevents a busy hour or model from becoming a hot key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, to_date, window

from kerbside.domain import (
    ACCIDENTS,
    CLASSES,
    FATAL,
    FEATURES,
    LABEL,
    FeatureSpec,
    Task,
)
from kerbside.models.bundle import Bundle
from kerbside.models.inference import Classifier
from kerbside.operators.features import compute_feature_moments
from kerbside.operators.metrics import (
    compute_class_scores,
    confusion_matrix,
    compute_overall_scores,
)
from kerbside.operators.prediction_log import judged
from kerbside.operators.reports import recode_reports
from kerbside.operators.requests import parse_requests, get_valid_requests
from kerbside.operators.rows import deduplicate_by_key
from kerbside.streaming.running import RunningStream, StreamTarget, upsert_aggregates

# A request's event time is the first non-null value among these columns.
_REQUEST_TIME_COLUMNS = ("sent_at", "received_at")


def monitor_request_outcomes(
    requests: DataFrame, target: StreamTarget
) -> RunningStream:
    """Count requests by hour and outcome, where the outcome is the error or 'ok:<model>'."""
    outcome = expr("coalesce(error, concat('ok:', model)) AS outcome")
    counts_df = (
        parse_requests(requests, _REQUEST_TIME_COLUMNS)
        .groupBy(_request_window("1 hour"), outcome)
        .count()
        .selectExpr("window.start AS hour_start", "outcome", "count AS requests")
    )
    return upsert_aggregates(counts_df, ["hour_start", "outcome"], target)


def monitor_severity_distribution(
    requests: DataFrame, bundle: Bundle, target: StreamTarget
) -> RunningStream:
    """Track each model's predicted class distribution over 24-hour windows with a 6-hour slide."""
    class_counts = (
        expr(f"count_if(severity_index = {code}) AS {name.lower()}")
        for code, name in ACCIDENTS.names.items()
    )
    distribution_df = (
        bundle.answer(get_valid_requests(requests, _REQUEST_TIME_COLUMNS))
        .groupBy(_request_window("24 hours", "6 hours"), "model")
        .agg(
            expr("count(*) AS requests"),
            *class_counts,
            expr(f"avg(probabilities[{FATAL}]) AS mean_p_fatal"),
        )
        .selectExpr("window.start AS window_start", "* EXCEPT (window)")
    )
    return upsert_aggregates(distribution_df, ["window_start", "model"], target)


def monitor_run_metrics(
    prediction_log: DataFrame, target: StreamTarget
) -> RunningStream:
    """Track accuracy and weighted F1 per run, model and stage as predictions are logged."""
    group_cols = ["run_id", "model", "stage"]

    def summarize(scores_df: DataFrame) -> DataFrame:
        return compute_overall_scores(scores_df, group_cols).select(
            *group_cols, "n_rows", "accuracy", "f1"
        )

    return upsert_aggregates(
        compute_class_scores(judged(prediction_log), group_cols, CLASSES),
        group_cols,
        target,
        summarize,
    )


def monitor_report_confusion(
    reports: DataFrame,
    feature_specs: Sequence[FeatureSpec],
    model: Classifier,
    target: StreamTarget,
) -> RunningStream:
    """Maintain a confusion matrix of reported versus predicted severity for each report date."""
    recoded_df = (
        recode_reports(reports, feature_specs)
        .filter("unmatched = 0")
        .withColumn("report_date", to_date("reported_at"))
        .selectExpr("report_id", "report_date", *FEATURES, f"{LABEL} AS actual")
    )
    scored_df = model.transform(deduplicate_by_key(recoded_df, ["report_id"]))
    confusion_df = confusion_matrix(scored_df, ["report_date"], CLASSES)
    key_cols = ["report_date", "actual", "predicted"]
    return upsert_aggregates(
        confusion_df.withColumnRenamed("n_rows", "reports"), key_cols, target
    )


def monitor_scaler_stats(
    df: DataFrame, task: Task, target: StreamTarget
) -> RunningStream:
    """Track each feature's running count, mean and scale over the rows usable for `task`."""
    moments_df = compute_feature_moments(task.usable(df), task.features)
    return upsert_aggregates(
        moments_df.select("feature", "n_rows", "mean", "scale"), ["feature"], target
    )


def _request_window(duration: str, slide: str | None = None) -> Column:
    return window(coalesce(*_REQUEST_TIME_COLUMNS), duration, slide)
