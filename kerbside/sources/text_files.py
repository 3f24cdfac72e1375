"""I/O for line-based files: the ten-column CSV dataset and JSON Lines scoring requests."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    json_tuple,
    min_by,
    row_number,
    struct,
    xxhash64,
)

from kerbside.domain import ACCIDENTS, FEATURES, LABEL, Task
from kerbside.sources.tables import FEATURE_CODES_DDL

# Header row of a dataset file: the nine features in order, then the label.
CSV_HEADER = (
    "Hour_of_Day,Speed_Limit_kmh,Weather_Condition,Road_Type,Light_Condition,"
    "Number_of_Vehicles,Alcohol_Involved,Seatbelt_Worn,Road_Surface,Accident_Severity"
)

# Maximum input size per micro-batch, unless a single file exceeds it.
MAX_BATCH_BYTES = 64 << 30

_MODIFIED_AT = "cast(_metadata.file_modification_time AS timestamp_ntz)"


def write_dataset_csv(df: DataFrame, path: str, task: Task = ACCIDENTS) -> None:
    """Write the features and label as CSV, omitting the key. Every file has a header row."""
    header_mapping = dict(zip((*FEATURES, LABEL), CSV_HEADER.split(","), strict=True))
    df.select(*task.features, task.label).withColumnsRenamed(header_mapping).write.csv(
        path, header=True
    )


def read_dataset_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read files written by `write_dataset_csv`, failing on any malformed line."""
    return spark.read.csv(
        path, f"{FEATURE_CODES_DDL}, {LABEL} int", header=True, mode="FAILFAST"
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as (file_id, line_no, line, file_path, modified_at).

    `file_id` hashes the path and a content checksum: the sum of line hashes weighted by line
    number. Line numbers and checksums are computed per input split, then offset by the line counts
    of the preceding splits, so no task has to hold an entire file, however large.
    """
    split_keys = ["file_path", "split_start"]
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() % (1L << 33) AS position",
        "value AS line",
        f"{_MODIFIED_AT} AS modified_at",
    )
    line_hash = "cast(xxhash64(line) >> 8 AS decimal(17))"
    split_stats = lines.groupBy(split_keys).agg(
        expr("count(*) AS size"),
        expr("min(position) AS first"),
        expr(f"sum({line_hash}) AS plain"),
        expr(f"sum({line_hash} * position) AS weighted"),
    )
    file_window = Window.partitionBy("file_path")
    checksum = expr("sum(weighted + plain * (skip + 1 - first))").over(file_window)
    offsets = split_stats.withColumn(
        "skip", F.sum("size").over(file_window.orderBy("split_start")) - col("size")
    ).select(*split_keys, "skip", xxhash64("file_path", checksum).alias("file_id"))
    split_line_no = row_number().over(
        Window.partitionBy(split_keys).orderBy("position")
    )
    return lines.join(offsets, split_keys).select(
        "file_id",
        (col("skip") + split_line_no).alias("line_no"),
        "line",
        "file_path",
        "modified_at",
    )


def read_request_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines requests into the request log schema; see `as_request_log`.

    Missing IDs are derived from the file ID and line number. Requests are deduplicated by ID,
    keeping the first by file modification time, then path, then line number.
    """
    lines = read_lines(spark, path)
    requests = as_request_log(
        lines, xxhash64("file_id", "line_no"), "file_path", "line_no"
    )
    arrival_order = struct("received_at", "file_path", "line_no")
    earliest = min_by(
        struct("caller_id", "sent_at", "received_at", "body"), arrival_order
    )
    return (
        requests.groupBy("request_id")
        .agg(earliest.alias("first"))
        .select("request_id", "first.*")
    )


def stream_request_lines(
    spark: SparkSession, path: str, bytes_per_batch: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream incoming JSON Lines request files into the request log schema.

    Missing IDs are derived from the file path and line text, so identical lines in a file share
    a request ID.
    """
    reader = spark.readStream.options(maxBytesPerTrigger=bytes_per_batch)
    lines = reader.text(path, lineSep="\n").selectExpr(
        "value AS line", "_metadata.file_path", f"{_MODIFIED_AT} AS modified_at"
    )
    return as_request_log(lines, xxhash64("file_path", "line"))


def as_request_log(
    lines: DataFrame, fallback_id: Column, *passthrough_cols: str
) -> DataFrame:
    """Convert JSON lines to request log rows, using the file modification time as `received_at`.

    Each line is either a request or an envelope whose `body` holds the request as an object or
    string. Both forms may have a `request_id`. Blank lines are dropped.
    """
    # A line is parsed a second time only if it contains "body" but no body was extracted.
    is_empty_envelope = """
        contains(line, '"body"') AND array_contains(json_object_keys(line), 'body')"""
    return (
        lines.filter(col("line").rlike(r"\S"))
        .select(
            "*", json_tuple("line", "request_id", "body").alias("own_id", "enclosed")
        )
        .select(
            coalesce(col("own_id").try_cast("bigint"), fallback_id).alias("request_id"),
            expr("cast(NULL AS bigint) AS caller_id"),
            expr("cast(NULL AS timestamp_ntz) AS sent_at"),
            expr("modified_at AS received_at"),
            expr(f"coalesce(enclosed, if({is_empty_envelope}, NULL, line)) AS body"),
            *passthrough_cols,
        )
    )
