import base64
import hashlib
import struct
from collections import Counter
from datetime import UTC, datetime

import pytest
import zstandard

from kerbside.llm import joins
from kerbside.llm.tables import read_table
from kerbside.llm.warc import fetch_records, index_warc, read_warc, write_warc
from kerbside.runtime import (
    checkpoint_dataframe,
    create_local_dataframe,
    session_settings,
)
from tests.llm.made_up_corpus import VERY_LONG_TEXT, with_conflicting_columns

# Synthetic pages; some attempt record injection. The last value is the page ID a revisit refers to.
PAGES = [
    (5, "https://a.example/", "<p>Grüße</p>", 3),
    (3, "https://b.example/ü b", "<p>Grüße</p>", None),
    (3, "https://b.example/ü b", "<p>Grüße</p>", None),
    (None, "https://c.example/", "<p>Grüße</p>", 3),
    (None, None, "without an id", None),
    (0, None, None, None),
    (7, "https://d.example/\r\nWARC-Type: forged", "", 0),
    (8, "", "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\x00", None),
    (-9, "https://e.example/", VERY_LONG_TEXT * 6, None),
]


def pages(spark, rows):
    return create_local_dataframe(
        spark, [row[:3] for row in rows], "page_id bigint, url string, html string"
    )


def decompress_frames(content: bytes) -> tuple[bytes, list[bytes]]:
    """Return the zstd dictionary and the records, decompressing each frame independently."""
    magic, size = struct.unpack_from("<II", content)
    assert magic == 0x184D2A5D
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : 8 + size])
    )
    remaining, records = content[8 + size :], []
    while remaining:
        assert (
            zstandard.get_frame_parameters(remaining).dict_id
            == dictionary.dict_id()
            != 0
        )
        decompressor = zstandard.ZstdDecompressor(dictionary).decompressobj()
        records.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    return dictionary.as_bytes(), records


@pytest.mark.parametrize("max_broadcast", [1000, 0])
def test_edge_case_pages_round_trip(spark, tmp_path, monkeypatch, max_broadcast):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast)
    write_warc(with_conflicting_columns(pages(spark, PAGES)), str(tmp_path / "warc"))
    records = read_warc(spark, str(tmp_path / "warc"))
    expected = Counter()
    for page_id, _, html, original_id in PAGES:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type, stored_payload = (
            ("response", payload) if original_id is None else ("revisit", None)
        )
        expected[
            page_id, record_type, original_id, len(payload), digest, stored_payload
        ] += 1
    assert Counter(map(tuple, records.drop("url", "record_id").collect())) == expected
    urls = dict(records.select("page_id", "url").collect())
    assert (urls[0], urls[3]) == ("about:blank", "https://b.example/%C3%BC%20b")


def test_revisit_references_response_and_small_payloads_are_not_deduplicated(
    spark, tmp_path
):
    pages_df = pages(spark, [PAGES[1], PAGES[0], PAGES[5], PAGES[6]]).coalesce(1)
    write_warc(pages_df, str(tmp_path / "warc"), 1, datetime(2031, 1, 2, tzinfo=UTC))
    (path,) = tmp_path.glob("warc/*.warc.zst")
    header_blocks = [
        record.split(b"\r\n\r\n")[0].decode()
        for record in decompress_frames(path.read_bytes())[1]
    ]
    headers = [
        dict(line.split(": ", 1) for line in block.split("\r\n")[1:])
        for block in header_blocks
    ]
    assert [header["WARC-Type"] for header in headers] == [
        "response",
        "revisit",
        "response",
        "response",
    ]
    assert headers[1]["WARC-Refers-To"] == headers[0]["WARC-Record-ID"]
    assert len({header["WARC-Record-ID"] for header in headers}) == 4
    assert {header["WARC-Date"] for header in headers} == {"2031-01-02T00:00:00Z"}


def test_writes_one_frame_per_record_and_dictionary_improves_compression(
    spark, medium, tmp_path
):
    pages_df = read_table(spark, medium, "pages")
    write_warc(pages_df, str(tmp_path / "warc"))
    (path,) = tmp_path.glob("warc/*.warc.zst")
    dictionary, records = decompress_frames(path.read_bytes())
    assert len(records) == pages_df.count() and b"WARC-Payload-Digest" in dictionary
    assert all(
        record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
        for record in records
    )
    assert path.stat().st_size < 0.75 * sum(
        len(zstandard.compress(record)) for record in records
    )

    path.write_bytes(path.read_bytes()[:-1])
    with pytest.raises(Exception, match="size that the manifest gives"):
        read_warc(spark, str(tmp_path / "warc")).count()


def test_task_retries_and_file_rollover_write_each_record_exactly_once(
    spark, small, tmp_path, losing_first_attempts
):
    pages_df = read_table(spark, small, "pages")
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}
    ):
        write_warc(pages_df, str(tmp_path / "warc"), bytes_per_file=1)
    actual_df = read_warc(spark, str(tmp_path / "warc")).selectExpr(
        "page_id", "url", "string(payload)"
    )
    assert sorted(actual_df.collect()) == sorted(pages_df.collect())
    assert losing_first_attempts.value == 4


def test_fetch_by_index_returns_all_edge_case_records(spark, tmp_path):
    warc_dir = str(tmp_path / "warc")
    write_warc(pages(spark, PAGES).repartition(2), warc_dir)
    index_df = index_warc(spark, warc_dir)
    null_entry_df = create_local_dataframe(
        spark, [[None] * len(index_df.columns)], index_df.schema
    )
    fetched_df = fetch_records(
        with_conflicting_columns(index_df.union(index_df).union(null_entry_df)),
        warc_dir,
    )
    assert Counter(fetched_df.collect()) == Counter(
        read_warc(spark, warc_dir).collect() * 2
    )


def test_fetch_depends_only_on_requested_frames(spark, small, tmp_path):
    pages_df = read_table(spark, small, "pages")
    warc_dir = str(tmp_path / "warc")
    write_warc(pages_df, warc_dir)
    index_df = checkpoint_dataframe(index_warc(spark, warc_dir))
    (path,) = tmp_path.glob("warc/*.warc.zst")
    # Zero out the unrequested records to verify that the fetch does not depend on them.
    content = bytearray(path.read_bytes())
    for row in index_df.filter("page_id % 7 != 0").collect():
        content[row.offset : row.offset + row.frame_bytes] = bytes(row.frame_bytes)
    path.write_bytes(content)
    fetched_df = fetch_records(index_df.filter("page_id % 7 = 0"), warc_dir)
    actual = fetched_df.selectExpr("page_id", "url", "string(payload)").collect()
    assert actual and sorted(actual) == sorted(
        pages_df.filter("page_id % 7 = 0").collect()
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    write_warc(pages(spark, []), str(tmp_path / "warc"))
    assert read_warc(spark, str(tmp_path / "warc")).isEmpty()
    assert fetch_records(
        index_warc(spark, str(tmp_path / "warc")), str(tmp_path)
    ).isEmpty()
