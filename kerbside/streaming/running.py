"""Helpers for starting streaming queries and upserting their aggregates into a table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kerbside.runtime import session_settings
from kerbside.sources.keyed_table import KeyedTable
from kerbside.sources.versions import Versions

# These streams drop duplicates however late they arrive, so every id stays in state. RocksDB keeps
# that state off-heap, and changelog checkpointing bounds the commit cost by the batch size.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamTarget:
    """Output and checkpoint location, trigger and state partitioning for a streaming query.

    Without an `interval` (e.g. '1 minute'), the query processes all available data and then stops.
    `state_partitions` is fixed on the first run and defaults to the number of shuffle partitions.
    """

    folder: str
    interval: str | None = None
    state_partitions: int | None = None

    def versions(self, spark: SparkSession, table_name: str) -> Versions:
        return Versions(spark, f"{self.folder}/{table_name}")

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start or resume a query, then restore the session config. The query keeps its own copy."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        settings = dict(_STATE_SETTINGS)
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        with session_settings(spark, settings):
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{self.folder}/checkpoint"
            )


@dataclass(frozen=True)
class RunningStream:
    """Handle to a started query; `read` returns the current contents of its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return its output table."""
        self.query.awaitTermination()
        return self.read()


def upsert_aggregates(
    agg_df: DataFrame,
    key_cols: Sequence[str],
    target: StreamTarget,
    postprocess: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> RunningStream:
    """Apply `postprocess` to the groups updated by each micro-batch and upsert the result.

    Rows hold cumulative totals rather than deltas, so batch writes are idempotent.
    """
    spark = agg_df.sparkSession
    table = KeyedTable(target.versions(spark, "current"), key_cols, ["batch_id"])

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(
            postprocess(batch_df).withColumn("batch_id", lit(batch_id).cast("bigint"))
        )

    query = target.start(
        spark, agg_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    )
    return RunningStream(query, lambda: table.read().drop("batch_id"))
