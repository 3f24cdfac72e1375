"""Model persistence. Models are stored as Parquet tables so that other tools can read them."""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from kerbside.runtime import create_local_dataframe, ship_package
from kerbside.sources import files
from kerbside.sources.tables import SCHEMAS, read_table, table_path

# Models are sent to every executor, so oversized ones are rejected on load.
MAX_MODEL_BYTES = 256 << 20


def read_model_table(
    spark: SparkSession,
    model_dir: str,
    table_name: str,
    sort_col: str,
    compress: bool = False,
) -> pa.Table:
    """Read a model table sorted by `sort_col`, raising if it is missing, empty or too large.

    With `compress`, rows are compressed before collection, which helps for large, repetitive models.
    """
    path = table_path(model_dir, table_name)
    if not files.exists(spark, path):
        raise FileNotFoundError(f"the saved models in {model_dir} lack {table_name}")
    if files.get_size_bytes(spark, path) > MAX_MODEL_BYTES:
        raise ValueError(
            f"{path} is larger than the {MAX_MODEL_BYTES} bytes allowed for a model"
        )
    df = read_table(spark, model_dir, table_name)
    table = _collect_compressed(df) if compress else df.toArrow()
    if table.num_rows == 0:
        raise FileNotFoundError(
            f"the saved models in {model_dir} have an empty {table_name}"
        )
    return table.sort_by(sort_col)


def write_model_table(
    spark: SparkSession,
    model_dir: str,
    table_name: str,
    rows: Iterable[Sequence],
    schema: str | None = None,
) -> None:
    df = create_local_dataframe(spark, rows, schema or SCHEMAS[table_name])
    df.coalesce(1).write.parquet(table_path(model_dir, table_name))


def _collect_compressed(df: DataFrame) -> pa.Table:
    ship_package(df.sparkSession)
    blobs = df.mapInArrow(_compress_batches, "data binary").toArrow()["data"]
    tables = [
        pq.ParquetFile(pa.BufferReader(blob.as_buffer())).read() for blob in blobs
    ]
    return pa.concat_tables(tables) if tables else pa.table({})


def _compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        stream = pa.BufferOutputStream()
        pq.write_table(pa.Table.from_batches([batch]), stream, compression="zstd")
        yield pa.record_batch({"data": [stream.getvalue().to_pybytes()]})
