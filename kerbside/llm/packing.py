"""Pack documents into fixed-capacity training sequences with little padding.

Only the histogram of piece lengths (at most `capacity` rows) is collected to the driver. The
resulting plan assigns a slot to the k-th piece of each length, and pieces are ranked in parallel.
Packing is therefore global, regardless of how the corpus is partitioned.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from kerbside.llm.columns import prepare_tasks
from kerbside.llm.joins import MAX_BROADCAST_ROWS
from kerbside.llm.packing_plan import Pattern, plan_sequences
from kerbside.llm.shards import Batches
from kerbside.llm.tokens import Vocabulary, id_column, downcast_ids, worker_encoder
from kerbside.runtime import (
    checkpoint_dataframe,
    collect_bounded,
    create_local_dataframe,
    settle_worker,
)

# Salt each length into several buckets per task so that ranking a hot length does not cause skew.
_BUCKETS_PER_TASK = 8
_SLOT_SCHEMA = """
    length bigint, first_rank bigint, end_rank bigint, copies bigint, first_sequence bigint,
    first_offset bigint"""


def tokenize_and_chunk(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int, id_bytes: int = 4
) -> DataFrame:
    """Tokenize each `text`, append the EOS token, and split it only if it exceeds `capacity`.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and
    `ids` (little-endian unsigned integers of `id_bytes` bytes). Only a document's first piece can
    be shorter than `capacity`. Every row is a document, even with a null or duplicate id. Null or
    empty text yields one piece containing only the EOS token. Other columns are ignored.
    """
    prepare_tasks(docs.sparkSession)

    def chunk_partition(batches: Batches) -> Batches:
        settle_worker()
        encoder = worker_encoder(vocabulary)
        for batch in batches:
            ids, doc_offsets = encoder.encode(batch["text"])
            n_pieces = -(-np.diff(doc_offsets) // capacity)
            doc_index = np.repeat(np.arange(batch.num_rows), n_pieces)
            pieces_after = (
                np.cumsum(n_pieces)[doc_index] - 1 - np.arange(len(doc_index))
            )
            piece_offsets = np.append(
                0, doc_offsets[doc_index + 1] - pieces_after * capacity
            )
            columns = {
                "doc_id": batch["doc_id"].take(doc_index),
                "piece": (n_pieces[doc_index] - 1 - pieces_after).astype(np.int32),
                "start": piece_offsets[:-1] - doc_offsets[doc_index],
                "length": np.diff(piece_offsets),
                "ids": id_column(downcast_ids(ids, id_bytes), piece_offsets),
            }
            yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return docs.select(col("doc_id").cast("bigint"), "text").mapInArrow(
        chunk_partition, schema
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row a zero-based `sequence_id` and an `offset` within it, based on `length`.

    Sequences are filled contiguously from offset 0. Equal-length and duplicate rows each get their
    own slot, in no guaranteed order. Existing `sequence_id` and `offset` columns are replaced, and
    all others are preserved. Empty input gives empty output; a length that is null or outside
    1..`capacity` raises an error.
    """
    spark = pieces.sparkSession
    n_buckets = _BUCKETS_PER_TASK * int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Checkpoint so that row numbers stay stable across task retries.
    bucketed = checkpoint_dataframe(
        pieces.drop("sequence_id", "offset").select(
            struct("*").alias("piece"),
            col("length").cast("bigint"),
            monotonically_increasing_id().alias("row_no"),
        )
    ).withColumn("bucket", pmod(xxhash64("row_no"), n_buckets))
    bucket_counts = checkpoint_dataframe(bucketed.groupBy("length", "bucket").count())
    histogram = collect_bounded(
        bucket_counts.groupBy("length").agg(F.sum("count")), capacity
    )
    runs = _slot_runs(plan_sequences(dict(histogram), capacity))
    slots = create_local_dataframe(spark, runs, _SLOT_SCHEMA)

    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("bucket"))
    bucket_offsets = bucket_counts.select(
        "length", "bucket", (running_total - col("count")).alias("before")
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("length", "bucket").orderBy("row_no")
    )
    return (
        bucketed.join(bucket_offsets.hint("shuffle_hash"), ["length", "bucket"])
        .withColumn("rank", col("before") + rank_in_bucket - 1)
        .join(broadcast(slots) if len(runs) <= MAX_BROADCAST_ROWS else slots, "length")
        .filter("first_rank <= rank AND rank < end_rank")
        .selectExpr(
            "piece.*",
            "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
            "first_offset + (rank - first_rank) % copies * length AS offset",
        )
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids` and its pieces' `doc_ids` and `offsets`.

    Each group has at most `capacity` pieces.
    """
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), pieces)
        .select(
            "sequence_id",
            "n_tokens",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
        )
    )


def _slot_runs(patterns: list[Pattern]) -> list[tuple[int, ...]]:
    """Build a `_SLOT_SCHEMA` row per pattern and length, mapping a range of ranks to slots."""
    runs, next_rank, sequence_id = [], Counter(), 0
    for contents, n_sequences in patterns:
        offset = 0
        for length, copies in contents:
            first_rank = next_rank[length]
            end_rank = next_rank[length] + copies * n_sequences
            runs.append((length, first_rank, end_rank, copies, sequence_id, offset))
            next_rank[length], offset = end_rank, offset + copies * length
        sequence_id += n_sequences
    return runs
