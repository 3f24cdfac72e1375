"""Encode text to token ids using a vocabulary file from the `tokenizers` library."""

import os
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import AddedToken, Tokenizer

from kerbside.llm.word_cache import WordCache

ID_TYPE = np.dtype("<u4")

_WORDS_PER_CALL = 32
# This cannot occur inside a word, because texts are split at the space it contains.
_SEPARATOR = "\N{OBJECT REPLACEMENT CHARACTER} \N{INTERLINEAR ANNOTATION ANCHOR}"
# Lookup table of the bytes that can start a whitespace character in UTF-8.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)
_PROBE_TEXT = "It's 12 of the  best:\n\n Ça \t va.\nNew York, e.g. , 東京 !\n"


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer, shipped to executors with each task, and its end-of-document id."""

    definition: str = field(repr=False)
    end_id: int

    @classmethod
    def load(cls, name: str, end_id: int, folder: str | None = None) -> "Vocabulary":
        """Load the file `name` from `folder`, which defaults to $TOKENIZER_DIR."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        return cls(path.read_text(encoding="utf-8"), end_id)


class Encoder:
    """Batch text encoder that caches token ids per word and only tokenizes cache misses.

    Most tokenizers never emit a token that crosses the start of a word, so a text's ids are its
    words' ids concatenated. If the tokenizer splits a probe text differently, the encoder falls
    back to whole texts. Special token names are encoded as plain text, so documents cannot inject
    special tokens. `id_bytes` is the smallest id width (2 or 4 bytes) that fits the vocabulary.
    """

    def __init__(self, vocabulary: Vocabulary):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = _plain_tokenizer(vocabulary.definition)
        self._end = pa.array([np.array([vocabulary.end_id], ID_TYPE).tobytes()])
        max_id = max(vocabulary.end_id, self._tokenizer.get_vocab_size() - 1)
        self.id_bytes = 2 if max_id < 1 << 16 else 4
        if _encodes_word_by_word(self._tokenizer):
            self._tokenizer.add_tokens([AddedToken(_SEPARATOR, normalized=False)])
        self._separator_id = self._tokenizer.token_to_id(_SEPARATOR)
        self._cache = WordCache()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of n texts and their n + 1 boundary offsets.

        Each text is terminated by the end id. Null text is treated as empty and yields only that id.
        """
        texts = texts.fill_null("").cast(pa.large_string())
        if self._separator_id is None:
            segments = texts
            text_starts = np.arange(len(texts) + 1)
            encode_segments = self._of_texts
        else:
            (segments, text_starts), encode_segments = (
                _split_at_word_starts(texts),
                self._of_words,
            )
        dict_array = segments.dictionary_encode()
        entries = pa.concat_arrays(
            [encode_segments(dict_array.dictionary), self._end]
        ).cast(pa.large_binary())
        entry_indices = np.insert(
            dict_array.indices.to_numpy(), text_starts[1:], len(entries) - 1
        )
        _, offsets, data_buffer = entries.take(entry_indices).buffers()
        boundary_indices = text_starts + np.arange(len(text_starts))
        bounds = np.frombuffer(offsets, np.int64)[boundary_indices] // ID_TYPE.itemsize
        return np.frombuffer(data_buffer, ID_TYPE, bounds[-1]), bounds

    def _of_texts(self, texts: pa.Array) -> pa.Array:
        encoded = (_ids(self._tokenizer, text) for text in texts.to_pylist())
        return pa.array(
            [np.array(ids, ID_TYPE).tobytes() for ids in encoded], pa.binary()
        )

    def _of_words(self, words: pa.Array) -> pa.Array:
        is_cached, *cached = self._cache.get(words)
        uncached_words = words.filter(~is_cached)
        encoded = self._ask(uncached_words.to_pylist())
        self._cache.offer(uncached_words, *encoded)
        indices = (
            np.where(
                is_cached, is_cached.cumsum(), is_cached.sum() + (~is_cached).cumsum()
            )
            - 1
        )
        return pa.concat_arrays([id_column(*cached), id_column(*encoded)]).take(indices)

    def _ask(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the words' concatenated ids and boundaries, batching calls to reduce overhead."""
        batch_texts = (
            _SEPARATOR.join([*batch, ""]) for batch in batched(words, _WORDS_PER_CALL)
        )
        ids = np.fromiter(
            chain.from_iterable(_ids(self._tokenizer, text) for text in batch_texts),
            ID_TYPE,
        )
        separator_indices = np.flatnonzero(ids == self._separator_id)
        return np.delete(ids, separator_indices), np.append(
            0, separator_indices - np.arange(len(words))
        )


@lru_cache(maxsize=1)
def worker_encoder(vocabulary: Vocabulary) -> Encoder:
    """Return a cached encoder, reused by successive tasks on the same Python worker."""
    return Encoder(vocabulary)


def downcast_ids(ids: np.ndarray, id_bytes: int) -> np.ndarray:
    """Cast ids to little-endian unsigned integers of `id_bytes` bytes, raising on overflow."""
    if int(ids.max(initial=0)) >> 8 * id_bytes:
        raise ValueError(f"the id {ids.max()} does not fit into {id_bytes} bytes")
    return ids.astype(f"<u{id_bytes}", copy=False)


def id_column(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array of the slices of `ids` between consecutive `bounds`."""
    offsets = pa.array(bounds * ids.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(ids)]
    )


def _ids(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _plain_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encodes_word_by_word(tokenizer: Tokenizer) -> bool:
    """Return whether splitting the probe text into words leaves its pre-tokenization unchanged."""

    def pre_tokenize(text: str) -> list[str]:
        if tokenizer.normalizer is not None:
            text = tokenizer.normalizer.normalize_str(text)
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    if tokenizer.pre_tokenizer is None:
        return False
    words, _ = _split_at_word_starts(pa.array([_PROBE_TEXT], pa.large_string()))
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    per_word_pieces = chain.from_iterable(map(pre_tokenize, words.to_pylist()))
    return pre_tokenize(_PROBE_TEXT) == list(per_word_pieces) and all(
        token.special for token in added_tokens
    )


def _split_at_word_starts(texts: pa.LargeStringArray) -> tuple[pa.Array, np.ndarray]:
    """Return all words, including leading whitespace, and the index of each text's first word.

    Splits occur before a space that precedes a word, a newline that follows a word, and a full
    stop or comma that follows a lowercase letter. Tokenizers already split at all these positions.
    """
    _, offsets, data_buffer = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data_buffer, np.uint8, bounds[-1])
    split_mask = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    split_mask[spaces] = ~_IS_WHITESPACE_LEAD_BYTE[data[spaces + 1]]
    newlines = np.flatnonzero(data[1:] == ord("\n")) + 1
    split_mask[newlines] = (data[newlines - 1] > ord(" ")) & (
        data[newlines - 1] <= ord("~")
    )
    punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    split_mask[punctuation] = (data[punctuation - 1] >= ord("a")) & (
        data[punctuation - 1] <= ord("z")
    )
    split_mask[: bounds[0]] = split_mask[bounds - 1] = False
    split_mask[bounds] = True
    split_offsets = np.flatnonzero(split_mask)
    words = pa.LargeStringArray.from_buffers(
        len(split_offsets) - 1, pa.py_buffer(split_offsets), data_buffer
    )
    return words, np.searchsorted(split_offsets, bounds)
