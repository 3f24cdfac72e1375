"""Schemas and I/O for the corpus tables, each a Parquet file or folder named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators.rows import spread
from kerbside.runtime import scratch_folder
from kerbside.sources import files
from kerbside.sources.tables import REPARTITION_BYTES_PER_CORE, table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents, repartitioning by id if the table is too small for one split per core."""
    docs_df = read_table(spark, folder, "documents")
    threshold_bytes = spark.sparkContext.defaultParallelism * REPARTITION_BYTES_PER_CORE
    needs_repartition = (
        files.get_size_bytes(spark, table_path(folder, "documents")) < threshold_bytes
    )
    return spread(docs_df, ["doc_id"]) if needs_repartition else docs_df


def fingerprint(spark: SparkSession, folder: str, name: str) -> int:
    """Hash the path, size and modification time of each file with rows. No data column is read."""
    metadata_df = read_table(spark, folder, name).select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    )
    return (
        metadata_df.distinct()
        .selectExpr("coalesce(bit_xor(xxhash64(*)), 0)")
        .first()[0]
    )


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a new Parquet table in the shared scratch folder and read it back.

    Unlike a checkpoint, a table supports column pruning and gives the planner an accurate size.
    """
    path = scratch_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
