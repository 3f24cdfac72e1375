"""Versioned outputs with atomic commits.

Spark's overwrite mode clears a directory before writing, so a job that fails partway leaves
nothing to read, and it cannot replace several tables atomically. Instead, each run writes a new
`version=N` directory and adds a commit marker last; readers use the latest committed version.
Versions are never deleted, so readers and streams still using an older one are safe. Each
output directory supports only one writer at a time.

Version numbers are contiguous, so an instance lists the directory only on its first lookup of the
latest version. After that, publish and read costs are independent of the number of versions.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbside.runtime import create_local_dataframe
from kerbside.sources import files

_COMPLETE = "_COMPLETE"
# Lists earlier versions that were started but never committed, if any.
_ABANDONED = "_ABANDONED.json"


@dataclass
class Versions:
    """Versioned storage for a single job's output."""

    spark: SparkSession
    folder: str
    _last_seen: int = field(default=0, init=False, repr=False, compare=False)

    @contextmanager
    def publish(self) -> Iterator[str]:
        """Yield a new version directory and commit it if the block exits without an error."""
        version = self._newest_begun() + 1
        previous_dir = next(self.newest_first(), None)
        version_dir = self._path(version)
        files.make_dirs(self.spark, version_dir)
        first_uncommitted = (
            parse_version_number(previous_dir) + 1 if previous_dir else 1
        )
        if abandoned := [
            *self._abandoned_before(previous_dir),
            *range(first_uncommitted, version),
        ]:
            files.write_json(
                self.spark, f"{version_dir}/{_ABANDONED}", {"versions": abandoned}
            )
        yield version_dir
        files.write_bytes(self.spark, f"{version_dir}/{_COMPLETE}", b"")

    def complete(self, holding: str | None = None) -> list[str]:
        """List committed version directories, oldest first.

        If `holding` is given, include only versions that contain that file or subdirectory.
        """
        versions = self._holding(_COMPLETE)
        if holding is not None:
            versions &= self._holding(holding)
        return [f"{self.folder}/{version}" for version in sorted(versions)]

    def current(self) -> str:
        """Return the directory of the latest committed version."""
        latest_dir = next(self.newest_first(), None)
        if latest_dir is None:
            raise FileNotFoundError(f"nothing has been published in {self.folder}")
        return latest_dir

    def newest_first(self) -> Iterator[str]:
        """Lazily iterate over committed version directories, newest first."""
        paths = map(self._path, range(self._newest_begun(), 0, -1))
        return (
            path for path in paths if files.exists(self.spark, f"{path}/{_COMPLETE}")
        )

    def is_empty(self) -> bool:
        return not any(self.newest_first())

    def read(self, table: str) -> DataFrame:
        """Read a Parquet table from the current version."""
        return self.spark.read.parquet(f"{self.current()}/{table}")

    def read_all(self, table: str, schema: str) -> DataFrame:
        """Read an append-only Parquet table across all committed versions."""
        latest_dir = next(self.newest_first(), None)
        if latest_dir is None:
            return create_local_dataframe(self.spark, [], schema)
        reader = self.spark.read.schema(f"{schema}, version int").option(
            "basePath", self.folder
        )
        df = reader.parquet(f"{self.folder}/version=*/{table}")
        version = col("version")
        is_committed = (version <= parse_version_number(latest_dir)) & ~version.isin(
            self._abandoned_before(latest_dir)
        )
        return df.filter(is_committed).drop("version")

    def read_partitions(
        self, table: str, schema: str, file_format: str = "parquet"
    ) -> DataFrame:
        """Read a table that is overwritten by partition, such as by day or run.

        Versions contain `table=NAME/KEY=VALUE` directories. Each partition is read from the latest
        committed version that wrote it for any table, so a rerun that writes no rows for one table
        also clears that table's partition.
        """
        committed_dirs = set(self.complete())
        committed_partitions = [
            (version, table_dir, partition)
            for path in files.glob(self.spark, self.folder, "version=*/table=*/*=*")
            for version, table_dir, partition in [path.split("/")]
            if f"{self.folder}/{version}" in committed_dirs
        ]
        latest_versions = {
            partition: version for version, _, partition in committed_partitions
        }
        paths = [
            f"{self.folder}/{version}/{table_dir}/{partition}"
            for version, table_dir, partition in committed_partitions
            if table_dir == f"table={table}" and latest_versions[partition] == version
        ]
        if not paths:
            return create_local_dataframe(self.spark, [], schema)
        df = self.spark.read.load(paths, file_format, schema, basePath=self.folder)
        return df.drop("version", "table")

    def _path(self, version: int) -> str:
        return f"{self.folder}/version={version:09d}"

    def _newest_begun(self) -> int:
        version = self._last_seen
        if not files.exists(self.spark, self._path(version)):
            version_dirs = files.glob(self.spark, self.folder, "version=*")
            version = parse_version_number(version_dirs[-1]) if version_dirs else 0
        while files.exists(self.spark, self._path(version + 1)):
            version += 1
        self._last_seen = version
        return version

    def _abandoned_before(self, version_dir: str | None) -> list[int]:
        if version_dir is None or not files.exists(
            self.spark, f"{version_dir}/{_ABANDONED}"
        ):
            return []
        return files.read_json(self.spark, f"{version_dir}/{_ABANDONED}")["versions"]

    def _holding(self, entry: str) -> set[str]:
        paths = files.glob(self.spark, self.folder, f"version=*/{entry}")
        return {path.partition("/")[0] for path in paths}


def parse_version_number(version_dir: str) -> int:
    return int(version_dir.rpartition("=")[2])
