"""Serialize and parse a training run's two result files, both JSON objects keyed by model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    format_string,
    regexp_extract,
    split,
    to_json,
    when,
)

from kerbside.domain import METRICS
from kerbside.functions.json_values import json_number, json_string, json_field
from kerbside.operators.json_objects import with_json_object
from kerbside.operators.rows import block_filter_pushdown, get_latest_per_key

METRICS_FILE = "metrics.json"
REPORTS_FILE = "classification_reports.json"
RESULT_FILES = (METRICS_FILE, REPORTS_FILE)

# The fixed-width layout of a report: a heading, the class rows, then accuracy and the averages.
_REPORT_HEADING = "              precision    recall  f1-score   support"
_REPORT_ROW = "%12s  %9.2f %9.2f %9.2f %9d"
_ACCURACY_ROW = "%12s  %29.2f %9d"
_SUMMARY_ROWS = 3

_NUMBER = r"[+-]?(?:[0-9]++\.[0-9]*+|\.[0-9]++)"
_INTEGER = r"[+-]?[0-9]++"
_NAME = r"[^ ](?:.*?[^ ])??"
_FULL_LINE = (
    rf"(?s)\A *+({_NAME}) ++({_NUMBER} ++{_NUMBER} ++{_NUMBER} ++{_INTEGER}) *+\z"
)
_ACCURACY_LINE = rf"\A *+accuracy ++({_NUMBER} ++{_INTEGER}) *+\z"


def build_metrics_documents(
    comparison_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Build one JSON `document` per group with each model's five metrics."""
    return _aggregate_json_by_model(
        comparison_df, group_cols, f"struct({', '.join(METRICS)})"
    )


def build_report_documents(
    reports_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Build one JSON `document` per group with each model's `classification_report` as text."""
    return _aggregate_json_by_model(
        format_report_text(reports_df), group_cols, "report"
    )


def format_report_text(reports_df: DataFrame) -> DataFrame:
    """Format the `report` array as a fixed-width table with two decimal places."""
    lines_sql = f"""
        transform(report, line -> if(
            line.precision IS NULL,
            format_string('{_ACCURACY_ROW}', line.row_name, bround(line.f1, 2), line.support),
            format_string('{_REPORT_ROW}', line.row_name, bround(line.precision, 2),
                          bround(line.recall, 2), bround(line.f1, 2), line.support)))"""
    text_sql = rf"""
        concat_ws('\n', '{_REPORT_HEADING}', '',
                  slice(report, 1, array_size(report) - {_SUMMARY_ROWS}), '',
                  slice(report, -{_SUMMARY_ROWS}, {_SUMMARY_ROWS}), '')"""
    return reports_df.withColumn("report", expr(lines_sql)).withColumn(
        "report", expr(text_sql)
    )


def get_latest_documents(
    documents_df: DataFrame, file_names: Sequence[str] = RESULT_FILES
) -> DataFrame:
    """Return the latest version of each named file per archive, parsed into `document`.

    `document` is null if that version cannot be parsed. There is no fallback to an older version.
    """
    filtered_df = documents_df.filter(col("file_name").isin(*file_names))
    latest_df = get_latest_per_key(
        filtered_df, ["archive_id", "file_name"], ["written_at", "document_id"]
    )
    return block_filter_pushdown(
        with_json_object(latest_df, "body", "document"), ["document"]
    )


def filter_unreadable_documents(latest_df: DataFrame) -> DataFrame:
    return latest_df.filter("document IS NULL").drop("document")


def combine_documents(latest_df: DataFrame) -> DataFrame:
    """Merge each archive's readable files into a JSON `document`, under "metrics" and "reports"."""
    metrics, reports = (
        F.max(when(col("file_name") == name, to_json("document")))
        for name in RESULT_FILES
    )
    document = format_string('{"metrics":%s,"reports":%s}', metrics, reports).alias(
        "document"
    )
    return latest_df.filter("document IS NOT NULL").groupBy("archive_id").agg(document)


def extract_model_entries(latest_df: DataFrame) -> DataFrame:
    """Explode each document into one row per model, with that model's metrics or report."""
    metric_exprs = (
        f"if(file_name = '{METRICS_FILE}', {json_number(json_field('entry', name))}, NULL) AS {name}"
        for name in METRICS
    )
    return latest_df.selectExpr(
        "archive_id",
        "file_name",
        "explode(cast(document AS map<string, variant>)) AS (model, entry)",
    ).selectExpr(
        "archive_id",
        "model",
        *metric_exprs,
        f"if(file_name = '{REPORTS_FILE}', {json_string('entry')}, NULL) AS report",
    )


def extract_stored_results(latest_df: DataFrame) -> DataFrame:
    """Return one row of metrics and report per archive and model found in either result file."""
    agg_exprs = (expr(f"max({name}) AS {name}") for name in (*METRICS, "report"))
    return (
        extract_model_entries(latest_df).groupBy("archive_id", "model").agg(*agg_exprs)
    )


def parse_report_rows(reports_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Parse the scores as printed in each text `report`, skipping lines in any other format."""
    line = col("line")
    numbers = when(col("name") != "", regexp_extract(line, _FULL_LINE, 2)).otherwise(
        regexp_extract(line, _ACCURACY_LINE, 1)
    )
    return (
        reports_df.selectExpr(
            *group_cols, r"posexplode(split(report, '\n')) AS (position, line)"
        )
        .filter(line.rlike(_FULL_LINE) | line.rlike(_ACCURACY_LINE))
        .withColumn("name", regexp_extract(line, _FULL_LINE, 1))
        .withColumn("numbers", split(numbers, " +"))
        .selectExpr(
            *group_cols,
            "position + 1 AS line_no",
            "if(name = '', 'accuracy', name) AS row_name",
            "double(try_element_at(numbers, -4)) AS precision",
            "double(try_element_at(numbers, -3)) AS recall",
            "double(element_at(numbers, -2)) AS f1",
            "try_cast(element_at(numbers, -1) AS bigint) AS support",
        )
    )


def _aggregate_json_by_model(
    df: DataFrame, group_cols: Sequence[str], value_sql: str
) -> DataFrame:
    """Aggregate each group into a JSON object keyed by model. Expects one row per model."""
    entries_sql = (
        f"map_from_entries(sort_array(collect_list(struct(model, {value_sql}))))"
    )
    return df.groupBy(*group_cols).agg(
        expr(f"to_json({entries_sql}, map('ignoreNullFields', 'false')) AS document")
    )
