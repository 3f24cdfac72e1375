"""Read and write web pages as WARC 1.1 archives with Zstandard dictionary compression.

A `.warc.zst` file starts with a skippable frame containing a dictionary trained on the file's
first records. Each record follows in a separate frame, which allows random access while still
exploiting redundancy across records.
"""

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, cycle, groupby, islice
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, octet_length, sha2, unhex
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbside.llm.columns import BATCH_BYTES, prepare_tasks
from kerbside.llm.joins import materialize_for_join
from kerbside.llm.shards import Batches, read_shards, write_shards
from kerbside.runtime import settle_worker
from kerbside.sources import files

RECORD_SCHEMA = """
    page_id bigint, url string, record_type string, record_id string, refers_to bigint,
    payload_bytes bigint, payload_digest string, payload binary"""
INDEX_SCHEMA = """
    page_id bigint, url string, record_type string, refers_to bigint, file string, offset bigint,
    frame_bytes bigint"""

# Skippable frame magic number and header, and the revisit profile, as defined by the specs.
DICTIONARY_MAGIC = 0x184D2A5D
FRAME_HEADER = struct.Struct("<II")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_MAX_DICTIONARY_BYTES = 112 << 10
_MIN_DICTIONARY_BYTES = 1 << 10
_TRAINING_BYTES = 4 << 20
_TRAINING_BYTES_PER_RECORD = 64 << 10
_MIN_TRAINING_RECORDS = 16
_READ_CHUNK_BYTES = 32 << 10
_URL_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    level: int = 3,
    bytes_per_file: int = 1 << 30,
) -> None:
    """Write one WARC record per (page_id, url, html) row to a new `folder`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the smallest `page_id` gets
    a response record, and the others get revisit records that refer to it. Duplicate rows of that
    page are also written as responses. Null ids sort last, a null `html` is treated as empty, and a
    null `url` is written as `about:blank`. Characters not allowed in a URL are percent-encoded.
    Payloads are never truncated. Other columns are ignored, and empty input produces a folder with
    no archives.
    """
    payload = coalesce(col("html"), lit("")).cast("binary")
    hashed_df = pages.select(
        col("page_id").cast("bigint"),
        "url",
        payload.alias("payload"),
        octet_length(payload).alias("payload_bytes"),
        unhex(sha2(payload, 256)).alias("content"),
    )
    originals_df = (
        hashed_df.where(col("payload_bytes") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page_id").alias("original"), count("*").alias("n_pages"))
        .where("n_pages > 1")
        .drop("n_pages")
    )
    records_df = hashed_df.join(materialize_for_join(originals_df), "content", "left")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    shard_writer = partial(_write_shard, date, level, bytes_per_file)
    write_shards(
        records_df,
        folder,
        ".warc.zst",
        shard_writer,
        "n_records bigint, n_bytes bigint",
    )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records written by `write_warc` into a DataFrame with `RECORD_SCHEMA`.

    A revisit record has a null `payload`, but includes the payload size and digest and the original
    page id in `refers_to`. Reading fails if a response payload does not match its declared size
    and digest.
    """
    return read_shards(
        spark,
        folder,
        partial(_parse_shard, _arrow_schema(RECORD_SCHEMA)),
        RECORD_SCHEMA,
    )


def index_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Build an index of record locations (`INDEX_SCHEMA`). Reads and verifies all archives once."""
    return read_shards(
        spark, folder, partial(_parse_shard, _arrow_schema(INDEX_SCHEMA)), INDEX_SCHEMA
    )


def fetch_records(index: DataFrame, folder: str) -> DataFrame:
    """Read only the records referenced by the given index rows, with `RECORD_SCHEMA`.

    Duplicate index rows produce duplicate records, and rows with a null `file`, `offset` or
    `frame_bytes` are dropped. Other columns are ignored. Reads are range-partitioned by file and
    offset, so a heavily requested file is split across tasks.
    """
    spark = index.sparkSession
    schema = _arrow_schema(RECORD_SCHEMA)
    prepare_tasks(spark)
    uri = files.qualify_path(spark, folder)

    def fetch_partition(batches: Batches) -> Iterator[dict]:
        settle_worker()
        filesystem, path = FileSystem.from_uri(uri)
        locations = chain.from_iterable(batch.to_pylist() for batch in batches)
        for file_name, file_locations in groupby(locations, itemgetter("file")):
            with filesystem.open_input_file(f"{path}/{file_name}") as file:
                decompressor = _read_dictionary(file)
                frames = (
                    file.read_at(loc["frame_bytes"], loc["offset"])
                    for loc in file_locations
                )
                yield from map(_parse_record, map(decompressor.decompress, frames))

    locations_df = index.select("file", "offset", "frame_bytes").dropna()
    sorted_df = locations_df.repartitionByRange("file", "offset").sortWithinPartitions(
        "file", "offset"
    )
    return sorted_df.mapInArrow(
        lambda batches: _as_batches(fetch_partition(batches), schema), RECORD_SCHEMA
    )


def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _write_shard(
    date: str, level: int, max_bytes: int, stream: pa.NativeFile, batches: Batches
) -> dict:
    formatted = (
        [_format_record(page, date) for page in batch.to_pylist()] for batch in batches
    )
    training_records = next(formatted)
    target_bytes = min(_TRAINING_BYTES, max_bytes)
    while sum(map(len, training_records)) < target_bytes and (
        next_batch := next(formatted, None)
    ):
        training_records += next_batch
    dictionary = _train_dictionary(training_records, level)
    compressed_dict = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    n_bytes = stream.write(
        FRAME_HEADER.pack(DICTIONARY_MAGIC, len(compressed_dict)) + compressed_dict
    )
    compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)
    n_records = 0
    for records in chain([training_records], formatted):
        n_bytes += stream.write(b"".join(map(compressor.compress, records)))
        n_records += len(records)
        if n_bytes >= max_bytes:
            break
    return {"n_records": n_records, "n_bytes": n_bytes}


def _train_dictionary(
    records: list[bytes], level: int
) -> zstandard.ZstdCompressionDict:
    """Train a Zstandard dictionary, repeating samples if there are too few for the trainer."""
    prefixes = [record[:_TRAINING_BYTES_PER_RECORD] for record in records]
    size = min(
        max(sum(map(len, prefixes)) // 32, _MIN_DICTIONARY_BYTES), _MAX_DICTIONARY_BYTES
    )
    samples = list(islice(cycle(prefixes), max(len(prefixes), _MIN_TRAINING_RECORDS)))
    return zstandard.train_dictionary(size, samples, k=256, d=8, level=level)


def _format_record(page: dict, date: str) -> bytes:
    is_revisit = page["original"] not in (None, page["page_id"])
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["payload_bytes"],
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else page["payload"]
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["content"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", _URL_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha1:{_digest(page['payload'])}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(page["original"], page["content"])
        fields["Refers-To-Page-ID"] = page["original"]
    return _format_header("WARC/1.1", fields) + block + b"\r\n\r\n"


def _format_header(first_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def _record_id(page_id: int | None, content_hash: bytes) -> str:
    """Derive an id from the page id and payload hash, so revisits can refer across tasks."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}:{content_hash.hex()}').urn}>"


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _parse_shard(schema: pa.Schema, file: pa.NativeFile, entry: dict) -> Batches:
    if file.size() != entry["n_bytes"]:
        raise ValueError(
            f"{entry['file']} does not have the size that the manifest gives"
        )
    records = (
        _parse_record(record)
        | {"file": entry["file"], "offset": offset, "frame_bytes": size}
        for offset, size, record in _read_frames(file)
    )
    return _as_batches(records, schema)


def _as_batches(records: Iterable[dict], schema: pa.Schema) -> Batches:
    buffer, size = [], 0
    for record in records:
        buffer.append(record)
        size += (
            len(record["url"])
            + len(record["record_id"])
            + len(record["payload"] or b"")
        )
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, size = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def _read_dictionary(file: pa.NativeFile) -> zstandard.ZstdDecompressor:
    magic, size = FRAME_HEADER.unpack(file.read(FRAME_HEADER.size))
    if magic != DICTIONARY_MAGIC:
        raise ValueError("the archive does not open with a dictionary frame")
    dictionary = zstandard.ZstdCompressionDict(zstandard.decompress(file.read(size)))
    return zstandard.ZstdDecompressor(dictionary)


def _read_frames(file: pa.NativeFile) -> Iterator[tuple[int, int, bytes]]:
    """Yield (offset, compressed size, decompressed bytes) for each frame after the dictionary."""
    decompressor = _read_dictionary(file)
    offset = file.tell()
    with io.BufferedReader(file, 1 << 20) as stream:
        buffer = b""
        while buffer := buffer or stream.read(_READ_CHUNK_BYTES):
            frame_decoder = decompressor.decompressobj()
            parts, bytes_read = [frame_decoder.decompress(buffer)], len(buffer)
            while not frame_decoder.eof:
                if not (chunk := stream.read(_READ_CHUNK_BYTES)):
                    raise ValueError(f"the record at byte {offset} is cut short")
                parts.append(frame_decoder.decompress(chunk))
                bytes_read += len(chunk)
            buffer = frame_decoder.unused_data
            yield offset, bytes_read - len(buffer), b"".join(parts)
            offset += bytes_read - len(buffer)


def _read_header(stream: BinaryIO) -> dict[str, str]:
    lines = iter(lambda: stream.readline().rstrip().decode(), "")
    return dict(line.split(": ", 1) for line in islice(lines, 1, None))


def _parse_record(record: bytes) -> dict:
    stream = io.BytesIO(record)
    fields = _read_header(stream)
    message = io.BytesIO(stream.read(int(fields["Content-Length"])))
    if stream.read() != b"\r\n\r\n":
        raise ValueError(
            f"record {fields['WARC-Record-ID']} does not have its stated length"
        )
    size = int(_read_header(message)["Content-Length"])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = message.read() if fields["WARC-Type"] == "response" else None
    if payload is not None and (len(payload), _digest(payload)) != (size, digest):
        raise ValueError(f"the payload of record {fields['WARC-Record-ID']} is damaged")
    page_id = fields.get("Page-ID")
    refers_to = fields.get("Refers-To-Page-ID")
    return {
        "page_id": page_id and int(page_id),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "record_id": fields["WARC-Record-ID"],
        "refers_to": refers_to and int(refers_to),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }
