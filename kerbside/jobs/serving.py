"""Batch jobs that validate, partition and score requests."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import format_string, to_date

from kerbside.domain import FEATURES
from kerbside.models.bundle import Bundle
from kerbside.operators.answers import (
    PERCENT_COLUMNS,
    build_responses,
    describe_answers,
    with_model_details,
)
from kerbside.operators.requests import parse_requests
from kerbside.runtime import cached, run_in_parallel
from kerbside.sources.tables import FEATURE_CODES_DDL, read_dimension, write_tables
from kerbside.sources.text_files import read_request_lines
from kerbside.sources.versions import Versions

_REQUEST_METADATA_SCHEMA = (
    "request_id bigint, caller_id bigint, received_at timestamp_ntz"
)
_DAILY_SCHEMAS = {
    "accepted": f"{_REQUEST_METADATA_SCHEMA}, model string, {FEATURE_CODES_DDL}, day date",
    "rejects": f"{_REQUEST_METADATA_SCHEMA}, error string, body string, day date",
}
_LOG_COLUMNS = ("caller_id", "received_at", "body")
_REJECT_COLUMNS = ("request_id", "caller_id", "received_at", "error", "body")
_CLASS_COLUMNS = ("severity_index", "severity", "badge", "color", "advice")
_RESPONSE_LINE = '{"request_id":%s,"status":%s,"response":%s}'


def divide_requests(
    requests: DataFrame, output_path: str, days: Sequence[date] = ()
) -> None:
    """Write valid requests to `accepted` (typed) and invalid ones to `rejects` (with raw body).

    Both tables are partitioned by the day received. If `days` is given, the input is filtered to
    those days. A run overwrites only the partitions for which it has requests.
    """
    spark = requests.sparkSession
    if days:
        requests = requests.filter(" OR ".join(map(_received_on_predicate, days)))
    dated_df = parse_requests(requests, _LOG_COLUMNS).withColumn(
        "day", to_date("received_at")
    )
    with (
        Versions(spark, output_path).publish() as version_dir,
        cached(dated_df) as parsed_df,
    ):
        valid_df = parsed_df.filter("error IS NULL").drop("error", "body")
        rejected_df = parsed_df.filter("error IS NOT NULL").drop("model", *FEATURES)
        run_in_parallel(
            spark,
            [
                partial(
                    _write_partitioned_by_day, valid_df, f"{version_dir}/table=accepted"
                ),
                partial(
                    _write_partitioned_by_day,
                    rejected_df,
                    f"{version_dir}/table=rejects",
                ),
            ],
        )


def read_partitioned_requests(
    spark: SparkSession, output_path: str, table: str
) -> DataFrame:
    """Read the current 'accepted' or 'rejects' table written by `divide_requests`."""
    return Versions(spark, output_path).read_partitions(table, _DAILY_SCHEMAS[table])


def score_requests(
    spark: SparkSession,
    requests: DataFrame | str,
    model_dir: str,
    lookup_dir: str,
    output_path: str,
) -> DataFrame:
    """Score requests from a DataFrame or JSON Lines directory and return the published `answers`.

    `model_dir` holds a saved bundle, and `lookup_dir` holds the class and model dimension tables.
    `answers` has one row per request and `rejects` holds the bodies of failed requests. A rerun
    replaces both tables together.
    """
    bundle = Bundle.load(spark, model_dir)
    with (
        Versions(spark, output_path).publish() as version_dir,
        cached(
            parse_requests(_resolve_request_log(spark, requests), _LOG_COLUMNS)
        ) as parsed_df,
    ):
        predictions_df = _build_enriched_predictions(
            parsed_df, bundle, lookup_dir
        ).select(
            "request_id",
            "error",
            "model",
            "model_name",
            *_CLASS_COLUMNS,
            *PERCENT_COLUMNS.values(),
        )
        rejected_df = parsed_df.filter("error IS NOT NULL").select(*_REJECT_COLUMNS)
        write_tables(version_dir, answers=predictions_df, rejects=rejected_df)
    return spark.read.schema(predictions_df.schema).parquet(f"{version_dir}/answers")


def write_responses(
    spark: SparkSession,
    requests: DataFrame | str,
    model_dir: str,
    lookup_dir: str,
    output_path: str,
) -> str:
    """Publish request_id, status and the nested response as JSON Lines; return the directory."""
    lines_df = response_lines(
        _resolve_request_log(spark, requests), Bundle.load(spark, model_dir), lookup_dir
    )
    with Versions(spark, output_path).publish() as version_dir:
        lines_df.write.text(f"{version_dir}/responses")
    return f"{version_dir}/responses"


def response_lines(requests: DataFrame, bundle: Bundle, lookup_dir: str) -> DataFrame:
    """Return one JSON line per request ID. `requests` may be a streaming DataFrame."""
    responses_df = build_responses(
        _build_enriched_predictions(parse_requests(requests), bundle, lookup_dir)
    )
    json_line = format_string(_RESPONSE_LINE, "request_id", "status", "response")
    return responses_df.select(json_line.alias("value"))


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `write_responses`, keeping each response as a JSON string."""
    return spark.read.json(
        path, "request_id bigint, status int, response string", mode="FAILFAST"
    )


def _received_on_predicate(day: date) -> str:
    """Build a range filter for `day`. Unlike a date function, it is pushed down to Parquet."""
    start, end = (
        f"TIMESTAMP_NTZ '{boundary}'" for boundary in (day, day + timedelta(days=1))
    )
    return f"received_at >= {start} AND received_at < {end}"


def _write_partitioned_by_day(rows: DataFrame, path: str) -> None:
    """Write Parquet partitioned by day, rebalancing to avoid small files and split skewed days."""
    rows.hint("rebalance", "day").write.partitionBy("day").parquet(path)


def _resolve_request_log(spark: SparkSession, requests: DataFrame | str) -> DataFrame:
    return (
        read_request_lines(spark, requests) if isinstance(requests, str) else requests
    )


def _build_enriched_predictions(
    parsed_df: DataFrame, bundle: Bundle, lookup_dir: str
) -> DataFrame:
    classes_df, catalog_df = (
        read_dimension(parsed_df.sparkSession, lookup_dir, name)
        for name in ("severity_classes", "model_catalog")
    )
    return with_model_details(
        describe_answers(bundle.answer(parsed_df), classes_df), catalog_df
    )
