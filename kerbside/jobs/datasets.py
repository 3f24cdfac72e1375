"""Jobs that generate, export and load the labelled CSV dataset."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, lit

from kerbside.domain import ACCIDENTS, FEATURES, LABEL, SEED
from kerbside.operators.dataset_lines import parse_dataset_lines
from kerbside.operators.synthesis import (
    DEFAULT_DISTRIBUTIONS,
    FeatureDistributions,
    generate_accidents,
)
from kerbside.runtime import cached
from kerbside.sources import files
from kerbside.sources.tables import FEATURE_CODES_DDL, write_tables
from kerbside.sources.text_files import read_lines, write_dataset_csv
from kerbside.sources.versions import Versions

log = logging.getLogger(__name__)

_LINE_KEY = ["file_id", "line_no"]
_LOADED_SCHEMAS = {
    "accepted": f"{FEATURE_CODES_DDL}, {LABEL} int",
    "quarantine": "line string",
}


def generate_dataset(
    spark: SparkSession,
    count_or_ids: int | DataFrame,
    output_dir: str,
    distributions: FeatureDistributions = DEFAULT_DISTRIBUTIONS,
    seed: int = SEED,
) -> DataFrame:
    """Generate a given number of synthetic accidents, or one per key in a DataFrame's first column.

    Publishes them as `dataset`, writes class counts to `summary.json` and returns the accidents.
    """
    ids_df = (
        spark.range(count_or_ids) if isinstance(count_or_ids, int) else count_or_ids
    )
    accidents = generate_accidents(
        ids_df.select(ids_df[0].alias(ACCIDENTS.key)), distributions, seed
    )
    with Versions(spark, output_dir).publish() as version_dir:
        observation = Observation()
        count_exprs = (
            count_if(col(LABEL) == code).alias(name)
            for code, name in ACCIDENTS.names.items()
        )
        write_dataset_csv(
            accidents.observe(observation, *count_exprs), f"{version_dir}/dataset"
        )
        total = sum(observation.get.values())
        summary = {
            "rows": total,
            "classes": {
                name: {
                    "rows": observation.get[name],
                    "percent": 100 * observation.get[name] / max(1, total),
                }
                for name in ACCIDENTS.class_names
            },
        }
        files.write_json(spark, f"{version_dir}/summary.json", summary)
    log.info("generated %s", summary)
    return accidents


def export_dataset(accidents: DataFrame, output_dir: str) -> str:
    """Publish all accidents as CSV, superseding any earlier export, and return the dataset path."""
    with Versions(accidents.sparkSession, output_dir).publish() as version_dir:
        write_dataset_csv(accidents, f"{version_dir}/dataset")
    return f"{version_dir}/dataset"


def load_dataset(spark: SparkSession, source: DataFrame | str, output_dir: str) -> None:
    """Append lines from a DataFrame or a directory of CSV files to `accepted` or `quarantine`.

    Loads are incremental and skip previously loaded lines. Files are identified by path and
    content, so a modified file is treated as new and loaded in full.
    """
    lines = read_lines(spark, source) if isinstance(source, str) else source
    store = Versions(spark, output_dir)
    if not store.is_empty():
        loaded_keys = read_load_outcomes(spark, output_dir).select(_LINE_KEY)
        keys_to_skip = loaded_keys.join(
            lines.select("file_id").distinct(), "file_id", "left_semi"
        )
        lines = lines.join(keys_to_skip, _LINE_KEY, "left_anti")
    with store.publish() as version_dir, cached(
        parse_dataset_lines(lines)
    ) as parsed_df:
        write_tables(
            version_dir,
            accepted=parsed_df.filter("accepted").select(*_LINE_KEY, *FEATURES, LABEL),
            quarantine=parsed_df.filter("NOT accepted").select(*lines.columns),
        )


def read_loaded(spark: SparkSession, output_dir: str, table_name: str) -> DataFrame:
    """Read the 'accepted' or 'quarantine' table across all completed loads."""
    schema = f"file_id bigint, line_no bigint, {_LOADED_SCHEMAS[table_name]}"
    return Versions(spark, output_dir).read_all(table_name, schema)


def read_load_outcomes(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return each loaded line with its `accepted` flag and ten parsed values (null if rejected)."""
    accepted_df = read_loaded(spark, output_dir, "accepted").withColumn(
        "accepted", lit(True)
    )
    rejected_df = read_loaded(spark, output_dir, "quarantine").withColumn(
        "accepted", lit(False)
    )
    outcomes_df = accepted_df.unionByName(rejected_df, allowMissingColumns=True)
    return outcomes_df.select(*_LINE_KEY, "accepted", *FEATURES, LABEL)
