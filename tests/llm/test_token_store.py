import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from kerbside.llm import queries
from kerbside.llm.elias_fano import EliasFano
from kerbside.llm.shards import read_manifest
from kerbside.llm.tables import read_table
from kerbside.llm.token_store import TokenFile, read_token_store, write_token_store
from kerbside.llm.tokens import Vocabulary
from kerbside.runtime import session_settings
from tests.llm.made_up_corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.llm.plain import reference_token_ids


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load("word_bpe_49k.json", end_id=1)


@given(
    st.lists(
        st.integers(-(2**63), 2**63 - 1) | st.integers(0, 40), max_size=400
    ).map(sorted)
)
def test_elias_fano_round_trips_sorted_sequences(values):
    encoded = EliasFano.from_bytes(EliasFano.encode(values).to_bytes())
    assert encoded.take(np.arange(len(values))[::-1]).tolist() == values[::-1]


def test_elias_fano_size_is_near_optimal_despite_large_gap():
    gaps = np.random.default_rng(0).geometric(1 / 900, 50_000)
    gaps[20_000] = 10**8
    offsets = gaps.cumsum()
    encoded = EliasFano.encode(offsets)
    assert (
        8 * len(encoded.to_bytes()) / len(offsets)
        < math.log2(offsets[-1] / len(offsets)) + 2.3
    )
    np.testing.assert_array_equal(encoded.take(np.arange(len(offsets))), offsets)


def test_elias_fano_rejects_decreasing_values_and_out_of_range_indices():
    with pytest.raises(ValueError, match="never decrease"):
        EliasFano.encode([2, 1])
    with pytest.raises(IndexError):
        EliasFano.encode([1, 2]).take([2])


def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, odd_docs, vocabulary, tmp_path
):
    store_dir = str(tmp_path / "a store")
    write_token_store(odd_docs, store_dir, vocabulary)
    rows = read_token_store(spark, store_dir).orderBy("start").collect()
    actual = Counter(
        (row.doc_id, *np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    )
    assert actual == Counter(
        (doc_id, *reference_token_ids(vocabulary, text))
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(row.doc_id for row in rows[2:]),
    ]
    assert [row.start for row in rows[1:]] == [
        row.start + row.n_tokens for row in rows[:-1]
    ]
    with pytest.raises(FileExistsError):
        write_token_store(odd_docs, store_dir, vocabulary)


def test_empty_input_produces_empty_store(spark, no_docs, vocabulary, tmp_path):
    write_token_store(no_docs, str(tmp_path / "store"), vocabulary)
    assert read_token_store(spark, str(tmp_path / "store")).isEmpty()


def test_shards_form_contiguous_array_despite_task_retries(
    spark, vocabulary, tmp_path, losing_first_attempts
):
    texts = [generate_text(seed, 1 + seed % 30) for seed in range(200)]
    store_dir = tmp_path / "store"
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with session_settings(spark, settings):
        write_token_store(
            documents(spark, enumerate(texts)), str(store_dir), vocabulary, 500
        )
    expected = [reference_token_ids(vocabulary, text) for text in texts]
    start_offsets = (
        read_token_store(spark, str(store_dir)).select("doc_id", "start").collect()
    )
    assert sorted(start_offsets) == list(
        enumerate(np.cumsum([0, *map(len, expected[:-1])]))
    )

    shard_names = sorted(
        row.file for row in read_manifest(spark, str(store_dir)).collect()
    )
    assert losing_first_attempts.value >= 8 and 8 < len(shard_names) < len(
        list(store_dir.glob("*.tokens"))
    )
    shards = [TokenFile(pa.memory_map(str(store_dir / name))) for name in shard_names]
    assert [
        shard[i].tolist() for shard in shards for i in range(len(shard))
    ] == expected
    assert (
        np.fromfile(store_dir / shard_names[0], "<u2", len(expected[0])).tolist()
        == expected[0]
    )


def test_query_returns_offset_and_checksum_per_document(spark, small, vocabulary):
    expected, start = [], 0
    for doc in read_table(spark, small, "documents").orderBy("doc_id").collect():
        ids = np.array(reference_token_ids(vocabulary, doc.text), "<u4")
        expected.append((doc.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(queries.token_store_offsets(spark, small).collect()) == expected
