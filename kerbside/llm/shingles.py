"""Word shingle sets: bottom-k sketches, hashes and exact Jaccard comparison.

Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer words than
the shingle width yields one shingle of all its words. Null or blank text yields an empty set.
"""

from functools import lru_cache

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import struct
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from kerbside.llm.columns import apply_batch_udf

# An odd number with evenly mixed bits: 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def bottom_k_sketch(text: Column, width: int, sketch_size: int) -> Column:
    """Return the shingle set's `n_shingles`, 128-bit `digest` and `sketch` of its lowest hashes."""

    def sketch_batch(texts: list[str | None]) -> list[tuple]:
        hash_sets = (_hash_shingles(doc_text, width) for doc_text in texts)
        return [
            (len(hashes), xxh3_128_digest(hashes), hashes[:sketch_size])
            for hashes in hash_sets
        ]

    return apply_batch_udf(
        sketch_batch, text, "n_shingles bigint, digest binary, sketch array<bigint>"
    )


def shingle_hashes(text: Column, width: int) -> Column:
    """Return the 64-bit hashes of all distinct shingles in the text."""
    return apply_batch_udf(
        lambda texts: [_hash_shingles(doc_text, width) for doc_text in texts],
        text,
        "array<bigint>",
    )


def jaccard_at_least(
    first: Column, second: Column, width: int, min_percent: int
) -> Column:
    """Return whether the shingle sets' exact (unhashed) Jaccard similarity reaches `min_percent`."""

    def compare_batch(pairs: list[dict]) -> list[bool]:
        get_shingles = lru_cache(maxsize=4)(_shingles)
        results = []
        for pair in pairs:
            first_set = get_shingles(pair["first"], width)
            second_set = get_shingles(pair["second"], width)
            n_common = len(first_set & second_set)
            results.append(
                0
                < 100 * n_common
                >= min_percent * (len(first_set) + len(second_set) - n_common)
            )
        return results

    return apply_batch_udf(
        compare_batch, struct(first.alias("first"), second.alias("second")), "boolean"
    )


def _split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def _shingles(text: str | None, width: int) -> set[tuple[bytes, ...]]:
    words = _split_words(text)
    return set(
        zip(*(words[offset:] for offset in range(min(width, len(words)))), strict=False)
    )


def _hash_shingles(text: str | None, width: int) -> np.ndarray:
    words = _split_words(text)
    if not words:
        return np.empty(0, np.int64)
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    hashes = np.zeros(max(len(words) - width + 1, 1), np.uint64)
    for offset in range(min(width, len(words))):
        hashes = (hashes ^ hashes >> np.uint64(32)) * _HASH_MULTIPLIER + word_hashes[
            offset : offset + len(hashes)
        ]
    sorted_hashes = np.sort(hashes.view(np.int64))
    return sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]
