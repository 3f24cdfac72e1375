"""Schemas and I/O for the input tables, each a file or directory named `<table>.parquet`."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from kerbside.domain import FEATURES, LABEL, FeatureSpec
from kerbside.operators.rows import spread
from kerbside.runtime import collect_bounded, run_in_parallel
from kerbside.sources import files

MAX_FEATURES = 4096
MAX_BROADCAST_BYTES = 1 << 20
REPARTITION_BYTES_PER_CORE = 4 << 20

FEATURE_CODES_DDL = ", ".join(f"{name} int" for name in FEATURES)
_FEATURE_STRINGS_DDL = ", ".join(f"{name} string" for name in FEATURES)

SCHEMAS = {
    "accidents": f"""
        accident_id bigint, district string, occurred_at timestamp_ntz, {FEATURE_CODES_DDL},
        {LABEL} int""",
    "accident_reports": f"""
        report_id bigint, accident_id bigint, reported_at timestamp_ntz, received_at timestamp_ntz,
        district string, occurred_at timestamp_ntz, {_FEATURE_STRINGS_DDL}, source_severity int,
        narrative string""",
    "dataset_lines": "file_id bigint, line_no bigint, line string",
    "score_requests": """
        request_id bigint, caller_id bigint, sent_at timestamp_ntz, received_at timestamp_ntz,
        body string""",
    "eval_predictions": """
        run_id bigint, model string, stage string, accident_id bigint, fold int, actual int,
        predicted int, probabilities array<double>, logged_at timestamp_ntz""",
    "run_documents": """
        document_id bigint, archive_id bigint, file_name string, written_at timestamp_ntz,
        body string""",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "feature_specs": """
        feature string, feature_no int, request_key string, codes array<int>,
        code_labels array<string>, draw_shares array<double>, center double, spread double""",
    "severity_classes": "severity string, severity_index int, color string, advice string",
    "model_catalog": """
        model string, model_name string, model_type string, settings string, note string""",
    "forest_trees": """
        tree_id bigint,
        nodes array<struct<feature_no: int, threshold: double, left_node: int, right_node: int,
                           class_weights: array<double>>>""",
    "svm_pairs": """
        pair string, low_class int, high_class int, gamma double, intercept double,
        sigmoid_a double, sigmoid_b double, vectors array<array<double>>,
        coefficients array<double>""",
    "network_layers": """
        layer_name string, layer_no int, weights array<array<double>>, biases array<double>""",
    "kernel_map": "landmark_no int, gamma double, landmark array<double>, projection array<double>",
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_repartitioned(
    spark: SparkSession, base_dir: str, name: str, key: str
) -> DataFrame:
    """Read a table with enough parallelism for expensive per-row processing.

    A table too small to give every core an input split is repartitioned by its unique `key`.
    Larger tables are not shuffled.
    """
    df = read_table(spark, base_dir, name)
    n_cores = spark.sparkContext.defaultParallelism
    if (
        files.get_size_bytes(spark, table_path(base_dir, name))
        < n_cores * REPARTITION_BYTES_PER_CORE
    ):
        return spread(df, [key])
    return df


def read_dimension(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a lookup table, adding a broadcast hint only if it is small on disk."""
    df = read_table(spark, base_dir, name)
    can_broadcast = (
        files.get_size_bytes(spark, table_path(base_dir, name)) <= MAX_BROADCAST_BYTES
    )
    return broadcast(df) if can_broadcast else df


def read_dictionary(spark: SparkSession, base_dir: str) -> list[FeatureSpec]:
    """Read the data dictionary as a list of feature specs, in feature order."""
    specs_df = read_table(spark, base_dir, "feature_specs").orderBy("feature_no")
    entries_df = specs_df.select("feature", "codes", "code_labels", "draw_shares")
    return [FeatureSpec(*row) for row in collect_bounded(entries_df, MAX_FEATURES)]


def write_tables(base_dir: str, **tables: DataFrame) -> None:
    """Write Parquet tables concurrently, each to a subdirectory named after the table."""
    writes = [
        partial(df.write.parquet, f"{base_dir}/{name}") for name, df in tables.items()
    ]
    run_in_parallel(next(iter(tables.values())).sparkSession, writes)
