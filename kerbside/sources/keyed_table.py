"""A merge-on-read Parquet table that supports batch upserts by key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from kerbside.operators.rows import get_latest_per_key
from kerbside.sources import files
from kerbside.sources.versions import Versions


@dataclass(frozen=True)
class KeyedTable:
    """A table that keeps the latest upserted row per key, as determined by `order`.

    Each batch writes only its own rows as a new version of `changes`, so write cost is independent
    of table size and replays are idempotent. After `max_changes` versions, the next batch compacts
    them into a `snapshot`, which bounds read amplification. Tables with distinct directory
    `prefix` values can share a version store and be committed atomically.
    """

    versions: Versions
    key: Sequence[str]
    order: Sequence[str]
    max_changes: int = 32
    prefix: str = ""

    def upsert(self, df: DataFrame) -> None:
        with self.versions.publish() as version_dir:
            self.write(version_dir, df)

    def write(self, version_dir: str, df: DataFrame) -> None:
        """Upsert `df` as part of the uncommitted version in `version_dir`."""
        active_dirs = self._live_folders()
        if len(active_dirs) < self.max_changes:
            df.write.parquet(f"{version_dir}/{self.prefix}changes")
        else:
            merged_df = df.sparkSession.read.parquet(*active_dirs).unionByName(df)
            snapshot_df = get_latest_per_key(merged_df, self.key, self.order)
            snapshot_df.write.parquet(f"{version_dir}/{self.prefix}snapshot")

    def read(self) -> DataFrame:
        active_dirs = self._live_folders()
        if not active_dirs:
            raise FileNotFoundError(
                f"no batch has been written to {self.versions.folder} yet"
            )
        return get_latest_per_key(
            self.versions.spark.read.parquet(*active_dirs), self.key, self.order
        )

    def _live_folders(self) -> list[str]:
        """Return the directories of the latest snapshot, if any, and all subsequent changes."""
        change_dirs = []
        for version_dir in self.versions.newest_first():
            if files.exists(
                self.versions.spark, f"{version_dir}/{self.prefix}snapshot"
            ):
                return [*change_dirs, f"{version_dir}/{self.prefix}snapshot"]
            change_dirs.append(f"{version_dir}/{self.prefix}changes")
        return change_dirs
