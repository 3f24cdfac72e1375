"""Store a corpus as one array of token ids with Elias-Fano encoded document boundaries.

A store is a folder of `.tokens` files whose arrays are concatenated in file name order. The
manifest records each file's `start` offset in the full array. The file layout is little-endian:

1. the token ids, as uint16 if the vocabulary fits and uint32 otherwise, starting at byte 0 so
   that a trainer can memory-map them;
2. the n + 1 boundaries of the file's n documents, Elias-Fano encoded;
3. the non-null document ids, also Elias-Fano encoded (documents with null ids come first);
4. a footer with the sizes of those three sections, the bytes per token id and a magic string.
"""

import struct
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from kerbside.llm.columns import BATCH_BYTES
from kerbside.llm.elias_fano import EliasFano
from kerbside.llm.shards import Batches, read_shards, write_shards
from kerbside.llm.tokens import (
    ID_TYPE,
    Vocabulary,
    id_column,
    downcast_ids,
    worker_encoder,
)

_FOOTER = struct.Struct("<QIIB8s")
_MAGIC = b"EFTOKEN1"
_DOCUMENTS_PER_LOOKUP = 4096


def write_token_store(
    docs_df: DataFrame, folder: str, vocabulary: Vocabulary, ids_per_file: int = 1 << 27
) -> None:
    """Tokenize each `text`, append the end id, and write the token ids in `doc_id` order.

    Every row is a document, including duplicates. Null ids sort first, and ties are broken by a
    hash of the text. Null or empty text encodes to just the end id. A file is closed after the
    batch that reaches `ids_per_file`, so documents are never split across files. Other columns
    are ignored, and empty input produces a store with no shards. `folder` must not exist.
    """
    # Salt with the source partition id so that heavily duplicated rows do not cause skew.
    keyed_df = docs_df.select(
        col("doc_id").cast("bigint"),
        "text",
        xxhash64("text").alias("text_hash"),
        spark_partition_id().alias("origin"),
    )
    sort_cols = ("doc_id", "text_hash", "origin")
    sorted_df = (
        keyed_df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select("doc_id", "text")
    )
    write_shard = partial(_write_shard, vocabulary, ids_per_file)
    write_shards(
        sorted_df,
        folder,
        ".tokens",
        write_shard,
        "n_docs bigint, n_ids bigint",
        _with_start_offsets,
    )


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, `start` offset in the full array, `n_tokens` and `ids`.

    `ids` holds little-endian unsigned 32-bit integers, regardless of their width on disk.
    """
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return read_shards(spark, folder, _parse_shard, schema)


class TokenFile:
    """Random-access reader for an open shard. Only its two Elias-Fano sequences stay in memory."""

    def __init__(self, file: pa.NativeFile):
        footer = file.read_at(_FOOTER.size, file.size() - _FOOTER.size)
        array_size, bounds_size, doc_ids_size, id_bytes, magic = _FOOTER.unpack(footer)
        if magic != _MAGIC:
            raise ValueError("not a complete token file")
        self._file = file
        self._id_type = np.dtype(f"<u{id_bytes}")
        self.bounds = EliasFano.from_bytes(file.read_at(bounds_size, array_size))
        self._doc_ids = EliasFano.from_bytes(
            file.read_at(doc_ids_size, array_size + bounds_size)
        )

    def __len__(self) -> int:
        return self.bounds.size - 1

    def __getitem__(self, number: int) -> np.ndarray:
        """Return the token ids of the document at index `number` in this file."""
        return self.ids(*self.bounds.take([number, number + 1]))

    def ids(self, start: int, end: int) -> np.ndarray:
        id_bytes = self._id_type.itemsize
        buffer = self._file.read_at((end - start) * id_bytes, start * id_bytes)
        return np.frombuffer(buffer, self._id_type)

    def doc_ids(self, indices: np.ndarray) -> pa.Array:
        """Return the ids of the documents at `indices`, which must be in ascending order."""
        positions = indices - (len(self) - self._doc_ids.size)
        non_null_ids = pa.array(self._doc_ids.take(positions[positions >= 0]))
        return pa.concat_arrays(
            [pa.nulls(len(positions) - len(non_null_ids), pa.int64()), non_null_ids]
        )


def _with_start_offsets(manifest: DataFrame) -> DataFrame:
    """Add each file's `start` offset. The unpartitioned window covers only one row per file."""
    running_total = F.sum("n_ids").over(Window.orderBy("file"))
    return manifest.withColumn("start", running_total - col("n_ids"))


def _write_shard(
    vocabulary: Vocabulary, max_ids: int, stream: pa.NativeFile, batches: Batches
) -> dict:
    encoder = worker_encoder(vocabulary)
    bounds = [np.zeros(1, np.int64)]
    doc_ids = []
    n_ids = 0
    for batch in batches:
        ids, batch_bounds = encoder.encode(batch["text"])
        stream.write(downcast_ids(ids, encoder.id_bytes))
        bounds.append(batch_bounds[1:] + n_ids)
        doc_ids.append(batch["doc_id"].drop_null().to_numpy().copy())
        n_ids += len(ids)
        if n_ids >= max_ids:
            break
    sections = [
        EliasFano.encode(np.concatenate(chunks)).to_bytes()
        for chunks in (bounds, doc_ids)
    ]
    stream.write(b"".join(sections))
    stream.write(
        _FOOTER.pack(
            n_ids * encoder.id_bytes, *map(len, sections), encoder.id_bytes, _MAGIC
        )
    )
    return {"n_docs": sum(map(len, bounds)) - 1, "n_ids": n_ids}


def _parse_shard(file: pa.NativeFile, entry: dict) -> Batches:
    token_file, start_doc = TokenFile(file), 0
    while start_doc < len(token_file):
        end_doc = min(start_doc + _DOCUMENTS_PER_LOOKUP, len(token_file))
        bounds = token_file.bounds.take(np.arange(start_doc, end_doc + 1))
        bounds = bounds[
            : np.searchsorted(bounds, bounds[0] + BATCH_BYTES // ID_TYPE.itemsize) + 1
        ]
        ids = token_file.ids(bounds[0], bounds[-1]).astype(ID_TYPE)
        n_docs = len(bounds) - 1
        columns = {
            "doc_id": token_file.doc_ids(np.arange(start_doc, start_doc + n_docs)),
            "start": bounds[:-1] + entry["start"],
            "n_tokens": np.diff(bounds),
            "ids": id_column(ids, bounds - bounds[0]),
        }
        yield pa.RecordBatch.from_pydict(columns)
        start_doc += n_docs
