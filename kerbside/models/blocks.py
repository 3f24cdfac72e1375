"""Pack a numeric DataFrame into blocks for iterative model fitting.

Rows are hash-partitioned into blocks of bounded size. Each pass sends the current parameters to
the blocks, and the executors sum the per-block results with a tree aggregation, so the driver
collects one result regardless of the block count. The block count and the row order within blocks
depend only on the data, so a fit is reproducible on any cluster. Blocks are checkpointed and passes
are stateless, so a failed task can simply be retried.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, spark_partition_id, substring

from kerbside.functions.numbers import as_doubles
from kerbside.runtime import (
    checkpoint_with_shuffle_cleanup,
    checkpoint_dataframe,
    collect_with_shuffle_cleanup,
    settle_worker,
    ship_package,
)

MAX_BLOCK_VALUES = 1 << 22
FAN_IN = 16
_SLICE_ROWS = 4096
_SCHEMA = "block int, data binary"
_SUM_SCHEMA = f"{_SCHEMA}, part int"

# Maps a part's index and sum to the result that is collected to the driver.
Finalizer = Callable[[int, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Block:
    """The rows processed by one task: the feature matrix `x` and the other columns by name."""

    number: int
    x: np.ndarray
    columns: dict[str, np.ndarray]

    @classmethod
    def unpack(cls, row: dict, width: int, others: Sequence[str]) -> "Block":
        """Deserialize a `Blocks.frame` row with `width` feature columns followed by `others`."""
        settle_worker()
        matrix = np.frombuffer(row["data"]).reshape(-1, width + len(others))
        columns = dict(zip(others, matrix[:, width:].T.copy(), strict=True))
        return cls(row["block"], matrix[:, :width].copy(), columns)

    def __len__(self) -> int:
        return len(self.x)

    def __getitem__(self, name: str) -> np.ndarray:
        return self.columns[name]

    def take(self, rows: np.ndarray | slice) -> "Block":
        columns = {name: values[rows] for name, values in self.columns.items()}
        return Block(self.number, self.x[rows], columns)


@dataclass(frozen=True)
class CheckpointedSum:
    """The sum from one pass, stored as a checkpointed row for the next pass's tasks to read."""

    frame: DataFrame

    def collect(self, count: int | None = None) -> np.ndarray:
        """Collect the first `count` values, or all values if `count` is None."""
        data = col("data") if count is None else substring("data", 1, 8 * count)
        return np.frombuffer(self.frame.select(data).toArrow()[0][0].as_buffer()).copy()


@dataclass(frozen=True)
class Blocks:
    """A DataFrame of up to `count` blocks, one per row.

    A shard is a group of `per_shard` consecutive blocks stored in order in one partition.
    """

    frame: DataFrame
    count: int
    width: int
    others: tuple[str, ...]
    per_shard: int = 1

    @classmethod
    def pack(
        cls, rows: DataFrame, features: Sequence[str], size: int, grain: int, cores: int
    ) -> "Blocks":
        """Pack approximately `size` distinct numeric rows, with one block per shard.

        The block count grows with the square root of `size / grain`, balancing per-block work
        against merge cost. It grows faster once blocks reach their size limit. Small blocks are
        coalesced into shared tasks when there are too few `cores` to run them all concurrently.
        """
        min_blocks = _min_block_count(rows, size)
        blocks = cls._deal(rows, features, max(math.isqrt(size // grain), min_blocks))
        return replace(
            blocks,
            frame=checkpoint_dataframe(blocks.frame).coalesce(max(cores, min_blocks)),
        )

    @classmethod
    def pack_shards(
        cls,
        rows: DataFrame,
        features: Sequence[str],
        size: int,
        n_shards: int,
        cores: int,
    ) -> "Blocks":
        """Pack about `size` rows into exactly `n_shards` shards, with as many blocks as needed."""
        per_shard = math.ceil(_min_block_count(rows, size) / n_shards)
        blocks = cls._deal(rows, features, n_shards * per_shard)
        blocks_df = blocks.frame
        if per_shard > 1:
            shard_id = expr(f"int(block DIV {per_shard})")
            blocks_df = blocks_df.repartitionById(
                n_shards, shard_id
            ).sortWithinPartitions("block")
        return replace(
            blocks,
            frame=checkpoint_dataframe(blocks_df).coalesce(cores),
            per_shard=per_shard,
        )

    @classmethod
    def _deal(cls, rows: DataFrame, features: Sequence[str], count: int) -> "Blocks":
        ship_package(rows.sparkSession)
        others = tuple(name for name in rows.columns if name not in features)
        columns = [*features, *others]
        partitioned_df = rows.repartition(count, *columns).sortWithinPartitions(
            *columns
        )
        numbered_df = partitioned_df.select(spark_partition_id(), *as_doubles(columns))
        return cls(
            numbered_df.mapInArrow(_pack_partition, _SCHEMA),
            count,
            len(features),
            others,
        )

    def sum_blocks(self, summarize: Callable[[Block], np.ndarray]) -> np.ndarray:
        """Return the flattened sum of `summarize(block)` over all blocks."""
        return self.sum_shards(lambda blocks: sum(map(summarize, blocks)))

    def sum_shards(
        self, summarize: Callable[[Iterator[Block]], np.ndarray]
    ) -> np.ndarray:
        """Call `summarize` with an iterator over each shard's blocks and sum the results."""
        return self._sum_parts(lambda blocks: [summarize(blocks)], _identity, tasks=1)[
            0
        ]

    def sum_shards_after(
        self,
        prev_sum: CheckpointedSum | None,
        summarize: Callable[[np.ndarray | None, Iterator[Block]], np.ndarray],
    ) -> CheckpointedSum:
        """Like `sum_shards`, but checkpoint the result instead of collecting it.

        `summarize` also receives the values of `prev_sum`.
        """
        blocks_df = self.frame
        width = self.width
        others = self.others
        if prev_sum is not None:
            # Avoid a broadcast join, which would collect the row to the driver.
            blocks_df = blocks_df.crossJoin(
                prev_sum.frame.selectExpr("data AS last_sum").hint(
                    "shuffle_replicate_nl"
                )
            )

        def summarize_shard(rows: Iterator[dict]) -> list[np.ndarray]:
            first_row = next(rows)
            prev_values = (
                np.frombuffer(first_row["last_sum"])
                if "last_sum" in first_row
                else None
            )
            blocks = (
                Block.unpack(row, width, others) for row in chain([first_row], rows)
            )
            return [summarize(prev_values, blocks)]

        sums_df = replace(self, frame=blocks_df)._sum_tree(
            summarize_shard, _identity, tasks=1
        )
        return CheckpointedSum(checkpoint_with_shuffle_cleanup(sums_df))

    def sum_rows(self, summarize: Callable[[Block], np.ndarray]) -> np.ndarray:
        """Like `sum_blocks`, but sum over rows, passing `summarize` a few thousand at a time."""
        return self.sum_blocks(partial(_sum_slices, summarize))

    def reduce_rows(
        self, summarize: Callable[[Block], np.ndarray], finish: Finalizer, tasks: int
    ) -> list[np.ndarray]:
        """Like `sum_rows`, but reduce large sums on the executors before collecting.

        `summarize` returns a matrix with one row per part. The parts are summed and finalized
        across `tasks` tasks, and only the output of `finish` for each part is collected.
        """
        summarize_block = partial(_sum_slices, summarize)
        return self._sum_parts(
            lambda blocks: sum(map(summarize_block, blocks)), finish, tasks
        )

    def _sum_parts(
        self,
        summarize: Callable[[Iterator[Block]], Sequence],
        finish: Finalizer,
        tasks: int,
    ) -> list[np.ndarray]:
        unpack = partial(Block.unpack, width=self.width, others=self.others)
        sums_df = self._sum_tree(
            lambda rows: summarize(map(unpack, rows)), finish, tasks
        )
        results = collect_with_shuffle_cleanup(sums_df).sort_by("part")
        return [np.frombuffer(data.as_buffer()).copy() for data in results["data"]]

    def _sum_tree(
        self,
        summarize: Callable[[Iterator[dict]], Sequence],
        finish: Finalizer,
        tasks: int,
    ) -> DataFrame:
        """Tree-aggregate the shards into one finalized row per part.

        `summarize` receives the rows of `frame` that belong to one shard.
        """
        per_shard = self.per_shard
        count = self.count // per_shard
        finalize_shard = finish if count == 1 else _identity

        def summarize_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard_id, rows in groupby(
                iter_rows(batches), lambda row: row["block"] // per_shard
            ):
                for part, values in enumerate(summarize(rows)):
                    yield _sum_row(shard_id, part, finalize_shard(part, values))

        sums_df = self.frame.mapInArrow(summarize_partition, _SUM_SCHEMA)
        while count > 1:
            count = math.ceil(count / FAN_IN)
            merge_sums = partial(
                _merge_partial_sums, finish if count == 1 else _identity
            )
            sums_df = (
                sums_df.selectExpr("*", f"block % {count} AS parent")
                .repartitionById(
                    count * tasks, expr(f"parent * {tasks} + part % {tasks}")
                )
                .sortWithinPartitions("parent", "part", "block")
                .mapInArrow(merge_sums, _SUM_SCHEMA)
            )
        return sums_df


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield a task's rows as dicts. A task has only a few rows, each holding a packed matrix."""
    for batch in batches:
        yield from batch.to_pylist()


def _min_block_count(rows: DataFrame, size: int) -> int:
    return max(1, math.ceil(size * len(rows.columns) / MAX_BLOCK_VALUES))


def _block_row(number: int, values: np.ndarray) -> pa.RecordBatch:
    data = pa.array([np.asarray(values, np.float64).tobytes()], pa.binary())
    return pa.record_batch({"block": pa.array([number], pa.int32()), "data": data})


def _pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = [np.stack(batch.columns, axis=1, dtype=np.float64) for batch in batches]
    if chunks:
        matrix = np.concatenate(chunks)
        if not np.isfinite(matrix).all():
            raise ValueError("cannot learn from features that are not finite")
        yield _block_row(int(matrix[0, 0]), matrix[:, 1:])


def _sum_slices(summarize: Callable[[Block], np.ndarray], block: Block) -> np.ndarray:
    starts = range(0, len(block), _SLICE_ROWS)
    return sum(
        summarize(block.take(slice(start, start + _SLICE_ROWS))) for start in starts
    )


def _merge_partial_sums(
    finish: Finalizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge partial sums in ascending block order so floating-point rounding is deterministic."""
    settle_worker()
    for (parent, part), rows in groupby(
        iter_rows(batches), itemgetter("parent", "part")
    ):
        yield _sum_row(
            parent, part, finish(part, sum(np.frombuffer(row["data"]) for row in rows))
        )


def _sum_row(number: int, part: int, values: np.ndarray) -> pa.RecordBatch:
    return _block_row(number, values).append_column(
        "part", pa.array([part], pa.int32())
    )


def _identity(_part: int, values: np.ndarray) -> np.ndarray:
    return values
