"""Maintain the latest version of each accident from a stream of out-of-order reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from kerbside.domain import FeatureSpec
from kerbside.operators.reports import (
    REPORT_ORDER_COLUMNS,
    recode_reports,
    filter_valid_reports,
    filter_invalid_reports,
)
from kerbside.operators.rows import get_latest_per_key
from kerbside.runtime import run_in_parallel
from kerbside.sources.keyed_table import KeyedTable
from kerbside.streaming.running import RunningStream, StreamTarget


def upsert_reports(
    reports: DataFrame, feature_specs: Sequence[FeatureSpec], target: StreamTarget
) -> RunningStream:
    """Upsert valid reports into `current` by accident id, and invalid reports into `quarantine`.

    Version order depends only on the reports' own columns, so the stream is stateless and a late
    or replayed batch cannot overwrite a newer version.
    """
    spark = reports.sparkSession
    current = KeyedTable(
        target.versions(spark, "current"), ["accident_id"], REPORT_ORDER_COLUMNS
    )
    quarantine = quarantine_table(spark, target)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        latest_df = get_latest_per_key(
            filter_valid_reports(batch_df), current.key, current.order
        )
        run_in_parallel(
            batch_df.sparkSession,
            [
                lambda: current.upsert(latest_df),
                lambda: quarantine.upsert(filter_invalid_reports(batch_df)),
            ],
        )

    query = target.start(
        spark,
        recode_reports(reports, feature_specs).writeStream.foreachBatch(upsert_batch),
    )
    return RunningStream(query, current.read)


def quarantine_table(spark: SparkSession, target: StreamTarget) -> KeyedTable:
    """Return the table of reports rejected by `upsert_reports`."""
    return KeyedTable(
        target.versions(spark, "quarantine"), ["report_id"], ["received_at"]
    )
