"""Streaming sources for ingesting new files and replaying existing tables."""

import math

from pyspark.sql import DataFrame, SparkSession

from kerbside.runtime import scratch_folder
from kerbside.sources import files
from kerbside.sources.tables import SCHEMAS, read_table, table_path
from kerbside.sources.text_files import MAX_BATCH_BYTES
from kerbside.streaming.running import StreamTarget

# Target range of on-disk input bytes per state store partition.
_MIN_PARTITION_BYTES = 1 << 20
_MAX_PARTITION_BYTES = 1 << 30


def read_parquet_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from `path` using the declared schema of `table`.

    Micro-batches are limited by `files_per_batch` if given, otherwise by `MAX_BATCH_BYTES`.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
    return reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES).parquet(path)


def create_temp_target(spark: SparkSession, base_dir: str, table: str) -> StreamTarget:
    """Create a stream target in the shared directory, with state partitions sized for `table`."""
    size_bytes = files.get_size_bytes(spark, table_path(base_dir, table))
    parallelism = min(
        spark.sparkContext.defaultParallelism,
        math.ceil(size_bytes / _MIN_PARTITION_BYTES),
    )
    n_partitions = max(1, parallelism, size_bytes // _MAX_PARTITION_BYTES)
    return StreamTarget(
        scratch_folder(spark, f"stream-{table}"), state_partitions=n_partitions
    )


def replay_table(
    spark: SparkSession, base_dir: str, table: str, n_batches: int = 3
) -> tuple[DataFrame, StreamTarget]:
    """Return a stream that replays a stored table, and a target from `create_temp_target`.

    A table with at least `n_batches` files is streamed in place; otherwise it is first
    repartitioned into more files. More than `n_batches` micro-batches are used if they would
    otherwise exceed `MAX_BATCH_BYTES`.
    """
    path = table_path(base_dir, table)
    df = read_table(spark, base_dir, table)
    target = create_temp_target(spark, base_dir, table)
    n_files = len(df.inputFiles())
    if n_files < n_batches:
        path = f"{target.folder}/arrivals"
        n_files = n_batches * target.state_partitions
        df.repartition(n_files).write.parquet(path)
    within_size_limit = files.get_size_bytes(spark, path) <= n_batches * MAX_BATCH_BYTES
    files_per_batch = math.ceil(n_files / n_batches) if within_size_limit else None
    return read_parquet_stream(spark, path, table, files_per_batch), target
