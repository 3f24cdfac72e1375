"""Elias-Fano encoding of a non-decreasing sequence, with random access (Vigna, 2013)."""

import struct
from dataclasses import dataclass

import numpy as np

_ONES_PER_SAMPLE = 128
# Header fields: value count, low bits per value, word count of the high bits, first value.
_HEADER = struct.Struct("<IBIq")


@dataclass(frozen=True)
class EliasFano:
    """Stores n values spanning a range u in at most 2.25 + log2(u / n) bits each.

    Values are stored as offsets from the first, with their low bits bit-packed. The i-th value
    sets the bit at position (its high bits + i) in the bit vector `high`. `samples` holds the
    position of every 128th set bit, so a select query scans only a few words.
    """

    size: int
    first: int
    low_width: int
    low: np.ndarray
    high: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode up to 2 ** 30 signed 64-bit values. Empty input and duplicates are allowed."""
        values = np.asarray(values, np.int64)
        if len(values) > 1 << 30 or np.any(values[1:] < values[:-1]):
            raise ValueError("expected at most 2 ** 30 values that never decrease")
        size = len(values)
        offsets = (values - values[:1]).view(np.uint64)
        low_width = max(0, (int(offsets[-1]) // size).bit_length() - 1) if size else 0
        low_bits = np.unpackbits(
            offsets.view(np.uint8).reshape(size, 8), 1, low_width, "little"
        )
        high_positions = (offsets >> np.uint64(low_width)).astype(np.int64) + np.arange(
            size
        )
        high_bits = np.zeros((high_positions.max(initial=0) // 64 + 1) * 64, bool)
        high_bits[high_positions] = True
        return cls(
            size,
            int(values[0]) if size else 0,
            low_width,
            np.packbits(low_bits, bitorder="little"),
            np.packbits(high_bits, bitorder="little").view("<u8"),
            high_positions[::_ONES_PER_SAMPLE].astype("<u4"),
        )

    def to_bytes(self) -> bytes:
        header = _HEADER.pack(self.size, self.low_width, len(self.high), self.first)
        return (
            header + self.high.tobytes() + self.samples.tobytes() + self.low.tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "EliasFano":
        size, low_width, n_words, first = _HEADER.unpack_from(data)
        high = np.frombuffer(data, "<u8", n_words, _HEADER.size)
        samples_offset = _HEADER.size + high.nbytes
        samples = np.frombuffer(
            data, "<u4", -(-size // _ONES_PER_SAMPLE), samples_offset
        )
        low = np.frombuffer(data, np.uint8, offset=samples_offset + samples.nbytes)
        return cls(size, first, low_width, low, high, samples)

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at `indices` without decoding the rest of the sequence."""
        indices = np.asarray(indices, np.int64)
        if np.any((indices < 0) | (indices >= self.size)):
            raise IndexError(f"the sequence has {self.size} values")
        values = (self._select(indices) - indices) << self.low_width
        for bit in range(self.low_width):
            positions = indices * self.low_width + bit
            values |= (self.low[positions >> 3] >> (positions & 7) & 1) << bit
        return values + self.first

    def _select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the positions in `high` of the set bits with the given zero-based `ranks`."""
        sample_positions = self.samples[ranks // _ONES_PER_SAMPLE].astype(np.uint64)
        word_index, bit_offset = np.divmod(sample_positions, 64)
        word = self.high[word_index] >> bit_offset << bit_offset
        ones_to_skip = ranks % _ONES_PER_SAMPLE
        while len(pending := np.flatnonzero(ones_to_skip >= np.bitwise_count(word))):
            ones_to_skip[pending] -= np.bitwise_count(word[pending])
            word_index[pending] += 1
            word[pending] = self.high[word_index[pending]]
        bits = np.unpackbits(word.view(np.uint8).reshape(-1, 8), 1, bitorder="little")
        bit_offset = np.argmax(bits.cumsum(1, np.uint8) > ones_to_skip[:, None], 1)
        return word_index.astype(np.int64) * 64 + bit_offset
