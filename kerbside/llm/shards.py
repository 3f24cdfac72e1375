"""Parallel reads and writes of binary shard files.

Each task attempt writes to unique file names. Spark then commits a Parquet table, `manifest`,
listing the files from successful attempts. Readers only open files in the manifest, so orphaned
files from a lost executor are never read, and nothing is overwritten or deleted.
"""

from collections.abc import Callable, Iterator
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbside.llm.columns import prepare_tasks
from kerbside.runtime import settle_worker
from kerbside.sources import files

Batches = Iterator[pa.RecordBatch]


def write_shards(
    df: DataFrame,
    folder: str,
    suffix: str,
    write_shard: Callable[[pa.NativeFile, Batches], dict],
    summary_schema: str,
    finalize_manifest: Callable[[DataFrame], DataFrame] = lambda manifest: manifest,
) -> None:
    """Write `df` to a new `folder` as shards whose file names sort in row order.

    `write_shard` consumes as many batches as it needs for one file and returns that file's values
    for `summary_schema`. `finalize_manifest` may add columns to the manifest before the commit.
    """
    spark = df.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(f"{folder} exists already")
    prepare_tasks(spark)
    files.make_dirs(spark, folder)
    uri = files.qualify_path(spark, folder)
    schema = StructType.fromDDL(f"file string, {summary_schema}")
    arrow_schema = to_arrow_schema(schema)

    def write_partition(batches: Batches) -> Batches:
        settle_worker()
        task, (filesystem, path) = TaskContext.get(), FileSystem.from_uri(uri)
        pending_batches = (batch for batch in batches if batch.num_rows)
        for shard_index, first_batch in enumerate(pending_batches):
            file_name = f"shard-{task.partitionId():07d}-{shard_index:05d}-{task.taskAttemptId()}{suffix}"
            with filesystem.open_output_stream(
                f"{path}/{file_name}", None, 1 << 20
            ) as stream:
                entry = write_shard(stream, chain([first_batch], pending_batches))
            yield pa.RecordBatch.from_pylist(
                [{"file": file_name} | entry], arrow_schema
            )

    finalize_manifest(df.mapInArrow(write_partition, schema)).write.parquet(
        f"{folder}/manifest"
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the folder's manifest, which has one row per shard."""
    return spark.read.parquet(f"{folder}/manifest")


def read_shards(
    spark: SparkSession,
    folder: str,
    parse_shard: Callable[[pa.NativeFile, dict], Batches],
    schema: str,
) -> DataFrame:
    """Read one shard per task, calling `parse_shard` with the open file and its manifest entry."""
    prepare_tasks(spark)
    manifest = read_manifest(spark, folder)
    uri = files.qualify_path(spark, folder)

    def read_partition(batches: Batches) -> Batches:
        settle_worker()
        filesystem, path = FileSystem.from_uri(uri)
        for batch in batches:
            for entry in batch.to_pylist():
                with filesystem.open_input_file(f"{path}/{entry['file']}") as file:
                    yield from parse_shard(file, entry)

    return manifest.repartition(max(1, manifest.count())).mapInArrow(
        read_partition, schema
    )
