"""Score streaming requests with exactly-once semantics."""

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kerbside.domain import ACCIDENTS
from kerbside.functions.numbers import probability_columns
from kerbside.jobs.serving import read_responses, response_lines
from kerbside.models.bundle import Bundle
from kerbside.operators.answers import PERCENT_COLUMNS, describe_answers
from kerbside.operators.requests import parse_requests
from kerbside.sources import files
from kerbside.sources.text_files import MAX_BATCH_BYTES, stream_request_lines
from kerbside.sources.versions import Versions, parse_version_number
from kerbside.streaming.running import RunningStream, StreamTarget

_VERSIONED_ANSWER_SCHEMA = """
    request_id bigint, error string, model string, severity_index int, p_slight double,
    p_serious double, p_fatal double, bundle_version int, batch_id bigint"""


def score_request_stream(
    requests: DataFrame, bundle: Bundle, classes: DataFrame, target: StreamTarget
) -> RunningStream:
    """Append each request's prediction or error to the `answers` table."""
    spark = requests.sparkSession
    path = f"{target.folder}/answers"
    enriched_df = describe_answers(bundle.answer(parse_requests(requests)), classes)
    detail_cols = ("severity_index", "severity", "color", *PERCENT_COLUMNS.values())
    answers_df = enriched_df.select("request_id", "error", "model", *detail_cols)
    query = target.start(
        spark, answers_df.writeStream.format("parquet").option("path", path)
    )
    return RunningStream(
        query, lambda: spark.read.schema(answers_df.schema).parquet(path)
    )


def score_request_files(
    spark: SparkSession,
    input_dir: str,
    bundle_dir: str,
    lookup_dir: str,
    target: StreamTarget,
    bytes_per_batch: int = MAX_BATCH_BYTES,
) -> RunningStream:
    """Score JSON Lines requests arriving in `input_dir` and write a full response for each.

    The model bundle is loaded once from `bundle_dir`; `lookup_dir` holds the class and model tables.
    Lines with request_id, status and response are appended to the `responses` directory.
    """
    requests = stream_request_lines(spark, input_dir, bytes_per_batch)
    responses_df = response_lines(requests, Bundle.load(spark, bundle_dir), lookup_dir)
    path = f"{target.folder}/responses"
    query = target.start(
        spark, responses_df.writeStream.format("text").option("path", path)
    )
    return RunningStream(query, lambda: read_responses(spark, path))


def score_with_latest_bundle(
    requests: DataFrame, bundle_store: Versions, target: StreamTarget
) -> RunningStream:
    """Score each micro-batch with the latest published model bundle, without restarting the query.

    Only fully written bundles are visible. Each batch uses a single bundle and records its version
    as `bundle_version`. A batch replayed after a restart keeps its original predictions, even if a
    newer bundle has since been published.
    """
    spark = requests.sparkSession
    answer_store = target.versions(spark, "answers")

    @lru_cache(maxsize=1)
    def load_bundle(bundle_dir: str) -> Bundle:
        return Bundle.load(spark, bundle_dir)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Only the most recent batch can be replayed.
        marker = f"_batch-{batch_id}"
        last_output_dir = next(answer_store.newest_first(), None)
        if last_output_dir and files.exists(spark, f"{last_output_dir}/{marker}"):
            # The batch must still run so that its ids are recorded in the deduplication state.
            batch_df.write.format("noop").mode("append").save()
            return
        latest_bundle_dir = bundle_store.current()
        answers_df = (
            load_bundle(latest_bundle_dir)
            .answer(batch_df)
            .select(
                "request_id",
                "error",
                "model",
                "severity_index",
                *probability_columns("probabilities", ACCIDENTS.class_names),
                lit(parse_version_number(latest_bundle_dir)).alias("bundle_version"),
                lit(batch_id).cast("bigint").alias("batch_id"),
            )
        )
        with answer_store.publish() as output_dir:
            answers_df.write.parquet(f"{output_dir}/rows")
            files.write_bytes(spark, f"{output_dir}/{marker}", b"")

    load_bundle(bundle_store.current())
    query = target.start(
        spark, parse_requests(requests).writeStream.foreachBatch(score_batch)
    )
    return RunningStream(
        query, lambda: answer_store.read_all("rows", _VERSIONED_ANSWER_SCHEMA)
    )
