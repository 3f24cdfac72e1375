"""Column helpers for applying expressions and Arrow UDFs to text and expanding the results."""

import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, inline, transform
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from kerbside.runtime import settle_worker, ship_package

BATCH_BYTES = 1 << 20
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_tasks(spark: SparkSession) -> None:
    """Ship the package to executors and default the Arrow batch size to 1 MiB.

    A task needs many times the batch size in memory. A user-configured size is not overridden.
    """
    ship_package(spark)
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))


def apply_batch_udf(
    batch_fn: Callable[[list], list], column: Column, data_type: str
) -> Column:
    """Apply `batch_fn` to a column as an Arrow UDF. It must return one result per input value."""
    prepare_tasks(SparkSession.active())
    spark_type = DataType.fromDDL(data_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batch: pa.Array) -> pa.Array:
        settle_worker()
        return pa.array(batch_fn(batch.to_pylist()), arrow_type)

    return arrow_udf(apply, spark_type)(column)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it per array element."""
    return transform(array(value), lambda x: body(x))[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand `struct_col` into top-level columns, replacing any with the same names.

    The struct is evaluated once per row, because downstream filters and projections cannot be
    pushed through the generator.
    """
    temp_name = f"result_{uuid.uuid4().hex}"
    struct_df = df.withColumn(temp_name, struct_col)
    field_names = struct_df.schema[temp_name].dataType.names
    return (
        struct_df.drop(*field_names)
        .select("*", inline(array(temp_name)))
        .drop(temp_name)
    )
