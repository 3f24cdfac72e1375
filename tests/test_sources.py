from contextlib import suppress
from types import SimpleNamespace

import pytest

from kerbside import runtime
from kerbside.sources import files, tables
from kerbside.sources.keyed_table import KeyedTable
from kerbside.sources.text_files import read_lines
from kerbside.sources.versions import Versions


def test_version_store_ignores_incomplete_versions(spark, tmp_path):
    store = Versions(spark, str(tmp_path / "odd [name] {1}"))
    with pytest.raises(FileNotFoundError):
        store.current()
    with store.publish() as first:
        files.write_bytes(spark, f"{first}/note", b"one")
    with pytest.raises(OSError, match="stopped"), store.publish() as incomplete:
        files.write_bytes(spark, f"{incomplete}/note", b"two")
        raise OSError("stopped")
    assert files.read_bytes(spark, f"{store.current()}/note") == b"one"
    with store.publish() as third:
        assert store.complete() == [first]
    assert store.complete() == [first, third]
    assert store.complete(holding="note") == [first]


def test_keyed_table_keeps_latest_row_across_snapshots(spark, tmp_path):
    store = Versions(spark, str(tmp_path))
    table = KeyedTable(store, ["key"], ["time"], max_changes=3)
    expected = {}
    for key, time in [(0, 5), (1, 1), (0, 2), (1, 3), (1, 3), (2, 0), (0, 4), (2, 9)]:
        table.upsert(
            runtime.create_local_dataframe(spark, [(key, time)], "key int, time int")
        )
        expected[key] = max(time, expected.get(key, time))
        assert sorted(table.read().collect()) == sorted(expected.items())
    assert len(store.complete(holding="snapshot")) == 2


def test_read_all_skips_incomplete_versions(spark, tmp_path):
    for version in range(1, 7):
        with suppress(OSError), Versions(spark, str(tmp_path)).publish() as version_dir:
            spark.range(version, version + 1).write.parquet(f"{version_dir}/rows")
            if version in (1, 3, 6):
                raise OSError("stopped")
    df = Versions(spark, str(tmp_path)).read_all("rows", "id bigint")
    assert sorted(row.id for row in df.collect()) == [2, 4, 5]


def test_batch_avoids_listing_versions_and_uses_constant_lookups(
    spark, tmp_path, monkeypatch
):
    df = spark.range(3).selectExpr("id", "id AS time")
    original_exists = files.exists

    def count_batch_lookups(num_versions: int) -> int:
        table_dir = tmp_path / str(num_versions)
        exists_calls = []
        for version in range(1, num_versions + 1):
            (table_dir / f"version={version:09d}").mkdir(parents=True)
            (table_dir / f"version={version:09d}" / "_COMPLETE").touch()
        df.write.parquet(str(table_dir / f"version={num_versions:09d}" / "snapshot"))
        table = KeyedTable(Versions(spark, str(table_dir)), ["id"], ["time"])
        table.upsert(df)
        with monkeypatch.context() as patch:
            patch.setattr(
                files,
                "exists",
                lambda *args: exists_calls.append(args) or original_exists(*args),
            )
            patch.setattr(
                files, "glob", lambda *_: pytest.fail("listed the versions again")
            )
            table.upsert(df)
            assert table.read().count() == 3
        return len(exists_calls)

    assert count_batch_lookups(10) == count_batch_lookups(2000)


def test_file_id_depends_on_line_order_but_not_split_size(spark, tmp_path):
    def compute_file_id(lines, split_bytes):
        (tmp_path / "lines.txt").write_text("\n".join(lines))
        with runtime.session_settings(
            spark, {"spark.sql.files.maxPartitionBytes": split_bytes}
        ):
            (id_row,) = (
                read_lines(spark, str(tmp_path)).select("file_id").distinct().collect()
            )
        return id_row

    lines = [f"line {i}" for i in range(100)]
    assert (
        compute_file_id(lines, "100")
        == compute_file_id(lines, "100000")
        != compute_file_id(lines[::-1], "100")
    )


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    lines_by_file = {
        "a.csv": [f"a{n}\rx" * (n % 4) for n in range(500)],
        "b.csv": ["only"],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_bytes("\n".join(lines).encode())
    with runtime.session_settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        rows = (
            read_lines(spark, str(tmp_path)).orderBy("file_path", "line_no").collect()
        )
    assert [(row.line_no, row.line) for row in rows] == [
        numbered_line
        for lines in lines_by_file.values()
        for numbered_line in enumerate(lines, 1)
    ]
    assert len({row.file_id for row in rows}) == 2


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(runtime.collect_bounded(spark.range(5), 5)) == 5
    with pytest.raises(ValueError, match="at most 5 rows"):
        runtime.collect_bounded(spark.range(6), 5)


def test_shared_dir_requires_checkpoint_config_on_cluster():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
    configured_spark = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert (
        [runtime.get_shared_dir(configured_spark)]
        == checkpoint_dirs
        == ["hdfs:///shared"]
    )
