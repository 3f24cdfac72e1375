"""Queries that evaluate past training runs from their logged predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get, inline

from kerbside.domain import ACCIDENTS, CLASSES, FATAL
from kerbside.jobs.evaluation import publish_evaluation, read_published_metrics
from kerbside.operators import metrics, prediction_log
from kerbside.operators.documents import format_report_text
from kerbside.operators.prediction_log import (
    HAS_ACTUAL,
    HAS_PROBABILITIES,
    judged,
    deduplicate_log,
)
from kerbside.runtime import scratch_folder
from kerbside.sources.tables import read_table

_RUN_MODEL_KEY = ("run_id", "model")


def confusion_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the test-set confusion matrix for each run and model."""
    return metrics.confusion_matrix(
        _read_test_predictions(spark, sf_dir), _RUN_MODEL_KEY, CLASSES
    )


def one_vs_rest_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expand each test prediction into three one-vs-rest rows, to trace a class's errors to rows."""
    return metrics.one_vs_rest_flags(
        _read_test_predictions(spark, sf_dir), CLASSES
    ).selectExpr(
        *_RUN_MODEL_KEY,
        "accident_id",
        "label AS severity_index",
        "is_actual",
        "is_predicted",
    )


def per_class_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute one-vs-rest metrics for each run, model and class."""
    return metrics.compute_class_scores(
        _read_test_predictions(spark, sf_dir), _RUN_MODEL_KEY, CLASSES
    ).selectExpr(
        *_RUN_MODEL_KEY,
        "label AS severity_index",
        "hits AS tp",
        "predictions - hits AS fp",
        "support - hits AS fn",
        "n_rows - support - predictions + hits AS tn",
        *metrics.CLASS_METRICS,
    )


def classification_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-class scores, accuracy, and macro and weighted averages for each run and model."""
    return _build_classification_reports(spark, sf_dir).select(
        *_RUN_MODEL_KEY, inline("report")
    )


def classification_report_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format the classification reports as the fixed-width text used in result files."""
    return format_report_text(_build_classification_reports(spark, sf_dir))


def cv_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean and range of cross-validation accuracy for each run and model."""
    fold_accuracy_df = metrics.compute_fold_accuracy(
        judged(_read_prediction_log(spark, sf_dir), "cv"), _RUN_MODEL_KEY
    )
    return metrics.summarize_cv_scores(fold_accuracy_df, _RUN_MODEL_KEY)


def evaluation_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish each run's model comparison as JSON and read the metrics back."""
    output_dir = scratch_folder(spark, "evaluation")
    publish_evaluation(_read_prediction_log(spark, sf_dir), output_dir)
    return read_published_metrics(spark, output_dir)


def top_class_mismatch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how often the predicted class is not the most probable, as can happen with SVM voting."""
    return prediction_log.compare_predicted_to_top_class(
        _read_prediction_log(spark, sf_dir), _RUN_MODEL_KEY
    )


def model_agreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute pairwise agreement between each run's models on the same test accidents."""
    return prediction_log.compute_pairwise_agreement(
        _read_prediction_log(spark, sf_dir).filter("stage = 'test'")
    )


def accuracy_by_feature(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Break down each model's errors and severity underestimates by feature value."""
    accidents_df = read_table(spark, sf_dir, "accidents")
    return prediction_log.compute_errors_by_feature(
        _read_test_predictions(spark, sf_dir), accidents_df
    )


def probability_calibration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each model's predicted probabilities with observed class frequencies."""
    return prediction_log.compute_calibration_bins(
        _read_prediction_log(spark, sf_dir).filter("stage = 'test'"), ["model"]
    )


def class_ranking_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute threshold-independent one-vs-rest ranking metrics for each run, model and class."""
    return prediction_log.compute_ranking_metrics(
        _read_prediction_log(spark, sf_dir).filter("stage = 'test'"), _RUN_MODEL_KEY
    )


def fatal_probability_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate Fatal probability quantiles per model and true class, for choosing alert thresholds."""
    log_df = (
        _read_prediction_log(spark, sf_dir).filter(HAS_ACTUAL).filter(HAS_PROBABILITIES)
    )
    deduplicated_df = deduplicate_log(
        log_df, "actual", get("probabilities", FATAL).alias("p_fatal")
    )
    percentiles = (5, 25, 50, 75, 95)
    return prediction_log.estimate_quantiles(
        deduplicated_df, ["model", "actual"], "p_fatal", percentiles
    )


def score_bootstrap_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute 95 % bootstrap intervals for test accuracy and F1, to separate real gaps from noise."""
    return prediction_log.compute_bootstrap_intervals(
        _read_test_predictions(spark, sf_dir), _RUN_MODEL_KEY, CLASSES
    )


def _read_prediction_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "eval_predictions")


def _read_test_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return judged(_read_prediction_log(spark, sf_dir), "test")


def _build_classification_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    scores_df = metrics.compute_class_scores(
        _read_test_predictions(spark, sf_dir), _RUN_MODEL_KEY, CLASSES
    )
    return metrics.classification_report(scores_df, _RUN_MODEL_KEY, ACCIDENTS.names)
