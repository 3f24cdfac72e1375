import math
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbside.llm import queries
from kerbside.llm.packing import assemble_sequences, tokenize_and_chunk, pack_pieces
from kerbside.llm.packing_plan import plan_sequences
from kerbside.llm.tables import read_table
from kerbside.llm.tokens import Vocabulary
from tests.llm.made_up_corpus import EDGE_CASE_ROWS
from tests.llm.plain import reference_token_ids


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load("byte_bpe_50k.json", end_id=2)


def expand_patterns(patterns) -> list[list[int]]:
    return sorted(
        sorted(
            (length for length, count in length_counts for _ in range(count)),
            reverse=True,
        )
        for length_counts, n_sequences in patterns
        for _ in range(n_sequences)
    )


def reference_chunks(ids: list[int], capacity: int) -> list[tuple[int, list[int]]]:
    starts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity)]
    return [
        (start, ids[start:end])
        for start, end in zip(starts, [*starts[1:], None], strict=True)
    ]


def assert_contiguous(packed_pdf, capacity: int) -> None:
    sorted_pdf = packed_pdf.sort_values(["sequence_id", "offset"])
    end_offsets = sorted_pdf.groupby("sequence_id")["length"].cumsum()
    assert (
        end_offsets == sorted_pdf["offset"] + sorted_pdf["length"]
    ).all() and end_offsets.max() <= capacity


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(0, 30)))
def test_plan_uses_each_piece_once_within_capacity(counts):
    sequences = expand_patterns(plan_sequences(counts, 40))
    assert Counter(length for lengths in sequences for length in lengths) == Counter(
        counts
    )
    assert all(0 < sum(lengths) <= 40 for lengths in sequences)
    assert sum(sum(lengths) <= 20 for lengths in sequences) <= 1


def test_plan_fills_gaps_exactly_with_available_singles_pairs_and_triples():
    counts = {100: 1, 90: 2, 10: 1, 60: 1, 23: 1, 17: 1, 55: 1, 15: 3}
    expected = [[55, 15, 15, 15], [60, 23, 17], [90], [90, 10], [100]]
    assert expand_patterns(plan_sequences(counts, 100)) == expected


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 20).map(lambda n: 2 * n), st.integers(1, 12)))
def test_plan_falls_back_to_best_fit_when_no_exact_fit_exists(counts):
    loads = []
    for length in sorted(Counter(counts).elements(), reverse=True):
        best_fit_load = max((load for load in loads if load + length <= 41), default=0)
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + length)
    assert sorted(map(sum, expand_patterns(plan_sequences(counts, 41)))) == sorted(
        loads
    )


def test_plan_for_trillions_of_pieces_is_compact_and_near_optimal():
    lengths = np.random.default_rng(0).lognormal(5.5, 1, 200_000).astype(int) % 1024 + 1
    counts = {
        length: n * 10**7 + length for length, n in Counter(lengths.tolist()).items()
    }
    patterns = plan_sequences(counts, 1024)
    lower_bound = sum(length * n for length, n in counts.items()) / 1024
    assert len(patterns) < 5000
    assert sum(pattern.n_sequences for pattern in patterns) < 1.002 * lower_bound


def test_edge_case_rows_round_trip_through_packed_sequences(odd_docs, vocabulary):
    packed_df = pack_pieces(
        tokenize_and_chunk(odd_docs, vocabulary, 256, id_bytes=2), 256
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    actual = Counter()
    for row in packed_df.collect():
        sequence = sequences[row.sequence_id]
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id
        ids = np.frombuffer(sequence.ids, "<u2")[
            row.offset : row.offset + row.length
        ].tolist()
        actual[row.doc_id, row.piece, row.start, *ids] += 1
    assert actual == Counter(
        (doc_id, piece, start, *ids)
        for doc_id, text in EDGE_CASE_ROWS
        for piece, (start, ids) in enumerate(
            reference_chunks(reference_token_ids(vocabulary, text), 256)
        )
    )


def test_empty_input_produces_no_pieces(no_docs, vocabulary):
    assert pack_pieces(tokenize_and_chunk(no_docs, vocabulary, 8), 8).isEmpty()


@pytest.mark.parametrize("length", ["0", "9", "int(NULL)"])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack_pieces(spark.range(1).selectExpr(f"{length} AS length"), 8)
