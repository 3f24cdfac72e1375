"""A fixed-size cache of token ids for frequent words."""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

# Each slot stores a word's bytes, length and token ids. The whole cache takes 30 MB.
NUM_SLOTS = 1 << 19
_KEY_BYTES, _MAX_IDS = 24, 8
_MAX_CREDIT = 6
# Odd constants with well-mixed bits, one per eight bytes of a key.
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64
)


class WordCache:
    """Direct-mapped cache: each word hashes to one slot, and lookups compare the full key.

    An entry gains credit on each hit and loses credit when an insert collides with it. It can only
    be evicted at zero credit, so rare words cannot evict frequent ones.
    """

    def __init__(self):
        self._keys = np.zeros((NUM_SLOTS, len(_HASH_MULTIPLIERS)), np.uint64)
        self._ids = np.zeros((NUM_SLOTS, _MAX_IDS), np.uint32)
        self._sizes, self._credit = np.zeros((2, NUM_SLOTS), np.int8)

    def get(
        self, words: pa.LargeStringArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hit mask, and the flattened token ids and offsets of the hits.

        `words` must not contain empty strings.
        """
        keys, slots = self._locate(words)
        is_hit = (self._keys.take(slots, 0) == keys).all(1)
        slots = slots[is_hit]
        self._credit[slots] += self._credit[slots] < _MAX_CREDIT
        sizes = self._sizes[slots]
        token_ids = self._ids.take(slots, 0)[np.arange(_MAX_IDS) < sizes[:, None]]
        return is_hit, token_ids, np.append(0, sizes.cumsum())

    def offer(
        self, words: pa.LargeStringArray, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Insert uncached words that are within the size limits and whose slot has zero credit."""
        keys, slots = self._locate(words)
        sizes = np.diff(offsets)
        lengths = keys.view(np.uint8)[:, -1]
        eligible = np.flatnonzero((lengths < _KEY_BYTES) & (sizes <= _MAX_IDS))
        target_slots, first_indices = np.unique(slots[eligible], return_index=True)
        is_available = self._credit[target_slots] == 0
        self._credit[target_slots] -= ~is_available
        admitted = eligible[first_indices[is_available]]
        slots = target_slots[is_available]
        self._keys[slots], self._sizes[slots] = keys[admitted], sizes[admitted]
        self._ids[slots] = _padded_windows(token_ids, offsets[admitted], _MAX_IDS)

    def _locate(self, words: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        _, offsets_buffer, data_buffer = words.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            words.offset : words.offset + len(words) + 1
        ]
        lengths = np.minimum(np.diff(offsets), _KEY_BYTES).astype(np.uint8)
        key_bytes = _padded_windows(
            np.frombuffer(data_buffer, np.uint8), offsets[:-1], _KEY_BYTES
        )
        key_bytes *= np.arange(_KEY_BYTES, dtype=np.uint8) < lengths[:, None]
        key_bytes[:, -1] = lengths
        keys = key_bytes.view(np.uint64)
        hashes = (keys ^ keys >> np.uint64(29)) @ _HASH_MULTIPLIERS >> np.uint64(40)
        return keys, hashes.astype(np.intp) % len(self._keys)


def _padded_windows(values: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return a window of `width` values at each start index, zero-padded past the end."""
    return sliding_window_view(np.pad(values, (0, width)), width)[starts]
