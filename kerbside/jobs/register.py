"""Incremental merge of incoming reports into the accident register.

The register is copied once as a `base` snapshot. Each merge then writes only the changes from its
own reports, so its cost scales with the number of reports rather than the size of the register.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kerbside.domain import FeatureSpec
from kerbside.operators.reports import (
    REPORT_ORDER_COLUMNS,
    apply_reports,
    to_register_schema,
    recode_reports,
    filter_valid_reports,
    filter_invalid_reports,
    nullify_unused_text,
)
from kerbside.operators.rows import get_latest_per_key
from kerbside.runtime import cached, run_in_parallel
from kerbside.sources.keyed_table import KeyedTable
from kerbside.sources.tables import write_tables
from kerbside.sources.versions import Versions


def merge_reports(
    accidents: DataFrame,
    reports: DataFrame,
    feature_specs: Sequence[FeatureSpec],
    output_dir: str,
) -> DataFrame:
    """Merge text-valued reports into the register in `output_dir` and return the updated register.

    The first merge starts from `accidents`, and later ones from the last completed merge. Changes
    and quarantined reports are published atomically, so an interrupted merge leaves the previous
    register intact and can be completed by rerunning it.
    """
    spark = reports.sparkSession
    base_store = Versions(spark, f"{output_dir}/base")
    merge_store = Versions(spark, output_dir)
    if base_store.is_empty():
        with base_store.publish() as version_dir:
            write_tables(version_dir, register=to_register_schema(accidents))
    updates_table = _register_table(merge_store)
    quarantine_table = _quarantine_table(merge_store)
    with (
        merge_store.publish() as version_dir,
        cached(
            nullify_unused_text(recode_reports(reports, feature_specs))
        ) as recoded_df,
    ):
        latest_df = get_latest_per_key(
            filter_valid_reports(recoded_df), updates_table.key, updates_table.order
        )
        writes = [
            (updates_table, latest_df),
            (quarantine_table, filter_invalid_reports(recoded_df)),
        ]
        run_in_parallel(
            spark, [partial(table.write, version_dir, df) for table, df in writes]
        )
    return read_register(spark, output_dir)


def read_register(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the register with all completed merges applied."""
    base_df = Versions(spark, f"{output_dir}/base").read("register")
    merge_store = Versions(spark, output_dir)
    return (
        base_df
        if merge_store.is_empty()
        else apply_reports(base_df, _register_table(merge_store).read())
    )


def read_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the quarantined reports from all completed merges, deduplicated by `report_id`."""
    return _quarantine_table(Versions(spark, output_dir)).read()


def _register_table(merge_store: Versions) -> KeyedTable:
    return KeyedTable(
        merge_store, ["accident_id"], REPORT_ORDER_COLUMNS, prefix="register_"
    )


def _quarantine_table(merge_store: Versions) -> KeyedTable:
    return KeyedTable(merge_store, ["report_id"], ["received_at"], prefix="quarantine_")
