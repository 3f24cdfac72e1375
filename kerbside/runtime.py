"""Helpers for Spark session setup, shared storage, caching, checkpointing and collecting."""

import gc
import io
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark import SparkFiles, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbside.sources import files

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}
_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_setup_lock = threading.RLock()
_settings_lock = threading.RLock()
_contexts_with_package = weakref.WeakSet()


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library defaults, overridden by `settings`."""
    builder = SparkSession.builder.appName("kerbside")
    return prepare_session(
        builder.config(map=_SETTINGS | (settings or {})).getOrCreate()
    )


def prepare_session(spark: SparkSession) -> SparkSession:
    """Configure an existing classic session to keep the last value of a duplicate JSON key.

    Required by the JSON parsing operators. The CLI and built-in queries already call this.
    """
    spark.conf.set(_ALLOW_DUPLICATE_KEYS_CONF, "true")
    return spark


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings for an operation that reads them at startup."""
    with _settings_lock:
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the cluster's configured checkpoint directory, which all executors can access.

    Only a local session may leave `spark.checkpoint.dir` unset; it falls back to a temp directory.
    """
    sc = spark.sparkContext
    with _setup_lock:
        shared_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if shared_dir is None:
            if not _is_local(spark):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            shared_dir = tempfile.mkdtemp(prefix="kerbside-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def scratch_folder(spark: SparkSession, name: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to executors, unless it was already submitted as an archive."""
    package_dir = Path(__file__).parent
    with _setup_lock:
        if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        # In local mode, use the SparkFiles root so the archive is deleted when the session stops.
        local_dir = (
            Path(SparkFiles.getRootDirectory()).as_uri() if _is_local(spark) else None
        )
        path = f"{local_dir or get_shared_dir(spark)}/{package_dir.name}-{uuid.uuid4().hex}.zip"
        files.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(files.qualify_path(spark, path))
        _contexts_with_package.add(spark.sparkContext)


@cache
def settle_worker() -> None:
    """Exclude loaded libraries from garbage collection, once per process. Call inside a task.

    A Python worker runs GC after every task. Traversing pandas and Arrow objects takes about
    50 ms each time, which is longer than most training passes.
    """
    gc.freeze()


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the block. Lost partitions are recomputed."""
    storage_level = rows.storageLevel
    if storage_level.useMemory or storage_level.useDisk:
        yield rows
        return
    # Without this, AQE cannot coalesce the small shuffle partitions of a cached plan.
    coalesce_conf = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
    }
    with session_settings(rows.sparkSession, coalesce_conf):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_in_parallel(spark: SparkSession, actions: Iterable[Callable]) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    actions = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max(1, len(actions))) as pool:
        return [
            future.result() for future in [pool.submit(action) for action in actions]
        ]


def collect_bounded(rows: DataFrame, max_rows: int) -> list[Row]:
    """Collect a small DataFrame, raising instead of truncating if it exceeds `max_rows`."""
    collected = rows.limit(max_rows + 1).collect()
    if len(collected) > max_rows:
        raise ValueError(
            f"expected at most {max_rows} rows of ({', '.join(rows.columns)})"
        )
    return collected


def collect_with_shuffle_cleanup(rows: DataFrame) -> pa.Table:
    """Collect the small result of a training pass as Arrow and clean up its shuffle files.

    Without cleanup, shuffle files from every pass accumulate until the JVM runs GC.
    """
    return _with_shuffle_cleanup(rows).toArrow()


def checkpoint_with_shuffle_cleanup(rows: DataFrame) -> DataFrame:
    """Like `collect_with_shuffle_cleanup`, but checkpoint the result to the shared directory."""
    return checkpoint_dataframe(_with_shuffle_cleanup(rows))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow so Spark can read it without starting Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def materialize_bounded(rows: DataFrame, max_rows: int) -> DataFrame:
    """Materialize a bounded result on the driver so downstream queries do not repeat the scan."""
    return create_local_dataframe(
        rows.sparkSession, collect_bounded(rows, max_rows), rows.schema
    )


def _with_shuffle_cleanup(rows: DataFrame) -> DataFrame:
    with session_settings(rows.sparkSession, {_SHUFFLE_CLEANUP_CONF: "true"}):
        return rows.alias("single_use")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
