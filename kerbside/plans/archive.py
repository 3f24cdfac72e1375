"""Queries that load archived result files as tables for comparison across runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbside.domain import METRICS
from kerbside.functions.numbers import percent_text
from kerbside.jobs.evaluation import load_stored_results
from kerbside.operators import documents
from kerbside.operators.metrics import unpivot_metrics
from kerbside.runtime import prepare_session, scratch_folder
from kerbside.sources.tables import read_table

_ARCHIVE_MODEL_KEY = ("archive_id", "model")


def stored_metrics_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the stored metrics and text report, with one row per archived run and model."""
    return load_stored_results(
        _read_archive(spark, sf_dir), scratch_folder(spark, "archive")
    )


def metric_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the stored metrics in long format, as percentages with display text."""
    entries_df = _read_model_entries(spark, sf_dir, documents.METRICS_FILE)
    return unpivot_metrics(entries_df, _ARCHIVE_MODEL_KEY, METRICS).select(
        *_ARCHIVE_MODEL_KEY,
        "measure",
        "percent",
        percent_text(col("share")).alias("display")
    )


def metrics_display_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per archived run and model, with metrics formatted for display."""
    formatted_metrics = (percent_text(col(metric)).alias(metric) for metric in METRICS)
    return _read_model_entries(spark, sf_dir, documents.METRICS_FILE).select(
        *_ARCHIVE_MODEL_KEY, *formatted_metrics
    )


def stored_results_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Combine each archived run's two result files into the single JSON document callers expect."""
    return documents.combine_documents(
        documents.get_latest_documents(_read_archive(spark, sf_dir))
    )


def stored_report_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the stored text reports into one row per score line."""
    return documents.parse_report_rows(
        _read_model_entries(spark, sf_dir, documents.REPORTS_FILE), _ARCHIVE_MODEL_KEY
    )


def _read_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(prepare_session(spark), sf_dir, "run_documents")


def _read_model_entries(spark: SparkSession, sf_dir: str, file_name: str) -> DataFrame:
    latest_df = documents.get_latest_documents(
        _read_archive(spark, sf_dir), [file_name]
    )
    return documents.extract_model_entries(latest_df)
