"""Run the streaming jobs to completion by replaying a stored table in micro-batches."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from kerbside.domain import ACCIDENTS, CLASSES, FEATURES, SEED
from kerbside.functions.draws import random_uniform_int
from kerbside.jobs.training import train_bundle
from kerbside.models.bundle import Bundle
from kerbside.models.forest import Forest
from kerbside.operators.reports import ENCODED_COLUMNS
from kerbside.plans.training import BACKTEST_START
from kerbside.runtime import prepare_session
from kerbside.sources import files
from kerbside.sources.tables import read_dictionary, read_dimension, read_table
from kerbside.streaming import monitors, scoring
from kerbside.streaming.arrivals import (
    read_parquet_stream,
    replay_table,
    create_temp_target,
)
from kerbside.streaming.register import upsert_reports


def request_scoring_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each incoming request once with the saved models."""
    requests, target = replay_table(prepare_session(spark), sf_dir, "score_requests")
    severity_classes = read_dimension(spark, sf_dir, "severity_classes")
    bundle = Bundle.from_tables(spark, sf_dir)
    return scoring.score_request_stream(
        requests, bundle, severity_classes, target
    ).result()


def stream_request_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return hourly counts of valid requests by model and failed requests by error."""
    requests, target = replay_table(prepare_session(spark), sf_dir, "score_requests")
    return monitors.monitor_request_outcomes(requests, target).result()


def stream_severity_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's predicted class distribution over sliding one-day windows."""
    requests, target = replay_table(prepare_session(spark), sf_dir, "score_requests")
    return monitors.monitor_severity_distribution(
        requests, Bundle.from_tables(spark, sf_dir), target
    ).result()


def stream_run_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update accuracy and weighted F1 per run, model and stage as predictions are logged."""
    return monitors.monitor_run_metrics(
        *replay_table(spark, sf_dir, "eval_predictions")
    ).result()


def stream_report_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert encoded reports, keeping the latest per accident regardless of arrival order."""
    reports, target = replay_table(spark, sf_dir, "accident_reports")
    latest_df = upsert_reports(reports, read_dictionary(spark, sf_dir), target).result()
    return latest_df.select("accident_id", "report_id", "reported_at", *ENCODED_COLUMNS)


def stream_report_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the saved random forest's daily confusion matrix against reported severity."""
    reports, target = replay_table(spark, sf_dir, "accident_reports")
    feature_specs = read_dictionary(spark, sf_dir)
    forest = Forest.load(spark, sf_dir, FEATURES, CLASSES)
    return monitors.monitor_report_confusion(
        reports, feature_specs, forest, target
    ).result()


def stream_scaler_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update the scaler statistics incrementally as labelled accidents arrive."""
    accidents, target = replay_table(spark, sf_dir, "accidents")
    return monitors.monitor_scaler_stats(accidents, ACCIDENTS, target).result()


def stream_scoring_model_swap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Simulate a model hot swap and return each response with the bundle that scored it.

    A single streaming query runs throughout. It starts with a bundle trained on accidents before
    `BACKTEST_START` and scores half of the request log while a second bundle is trained on all
    accidents. The other half arrives after the second bundle is published.
    """
    target = replace(
        create_temp_target(spark, sf_dir, "score_requests"), interval="1 second"
    )
    bundle_store = target.versions(spark, "bundles")
    input_dir = f"{target.folder}/arrivals"
    accidents, request_log = (
        read_table(spark, sf_dir, name) for name in ("accidents", "score_requests")
    )
    bucket = random_uniform_int("request_id", 0, 2, "arrival", SEED)

    historical_df = accidents.filter(f"occurred_at < TIMESTAMP_NTZ '{BACKTEST_START}'")
    train_bundle(historical_df, ACCIDENTS, bundle_store.folder)
    files.make_dirs(spark, input_dir)
    requests = read_parquet_stream(prepare_session(spark), input_dir, "score_requests")
    stream = scoring.score_with_latest_bundle(requests, bundle_store, target)
    try:
        request_log.filter(bucket == 0).write.mode("append").parquet(input_dir)
        train_bundle(accidents, ACCIDENTS, bundle_store.folder)
        request_log.filter(bucket == 1).write.mode("append").parquet(input_dir)
        stream.query.processAllAvailable()
    finally:
        stream.query.stop()
    return stream.read()
