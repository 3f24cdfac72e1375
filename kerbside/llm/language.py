"""Language identification with a string kernel (Ionescu, Popescu and Cahill, 2014).

The blended-spectrum presence kernel counts the distinct character n-grams, up to a maximum length,
that two texts share. One-vs-rest kernel ridge regression uses a Nystrom approximation with a few
hundred landmark texts (Williams and Seeger, 2001), so scoring a batch of documents takes two
matrix multiplications and no shuffle.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from kerbside.llm.columns import apply_batch_udf, with_struct_fields
from kerbside.llm.samples import balanced_sample, sample_labelled_texts
from kerbside.llm.shards import Batches

UNDETERMINED = "und"

_HASH_BITS = 16
_TEXTS_PER_MATMUL = 128
_FITTING_TASKS = 8
# Inverse softmax temperature for the regression outputs, whose targets are 1 and -1.
_SHARPNESS = 4.0
# An odd number with evenly mixed bits: 2 ** 32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_ASCII_NON_LETTERS_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalpha() else ord(" ") for b in range(256)
)


def hash_ngrams(text: str | None, max_n: int) -> np.ndarray:
    """Return the n-gram hash buckets of the lowercased text, with ASCII non-letters as spaces."""
    normalized = (
        (text or "").lower().encode().translate(_ASCII_NON_LETTERS_TO_SPACE).decode()
    )
    code_points = np.frombuffer(f" {normalized} ".encode("utf-32-le"), "<u4")
    present = np.zeros(1 << _HASH_BITS, bool)
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for offset in range(max_n):
        hashes = (hashes[:-1] + code_points[offset:]) * _HASH_MULTIPLIER
        present[hashes >> np.uint32(32 - _HASH_BITS)] = True
    return np.flatnonzero(present)


@dataclass(frozen=True)
class LandmarkKernel:
    """Kernel between input texts and the landmarks, normalized so that self-similarity is 1."""

    landmarks: list[np.ndarray]
    longest_ngram: int

    def of_texts(self, texts: list[str | None]) -> np.ndarray:
        blocks = [
            self.of_slots([hash_ngrams(text, self.longest_ngram) for text in batch])
            for batch in batched(texts, _TEXTS_PER_MATMUL)
        ]
        return np.concatenate([np.empty((0, len(self.landmarks))), *blocks])

    def of_slots(self, hashed_texts: list[np.ndarray]) -> np.ndarray:
        size_products = np.outer(
            list(map(len, hashed_texts)), list(map(len, self.landmarks))
        )
        return (
            self._presence(hashed_texts)
            @ self._landmark_presence.T
            / np.sqrt(size_products)
        )

    def _presence(self, hashed_texts: list[np.ndarray]) -> np.ndarray:
        """Build a binary matrix with a row per text and a column per bucket used by a landmark."""
        matrix = np.zeros((len(hashed_texts), self._columns.max() + 1), np.float32)
        for row, buckets in zip(matrix, hashed_texts, strict=True):
            row[self._columns[buckets]] = 1
        return matrix[:, 1:]

    @cached_property
    def _columns(self) -> np.ndarray:
        used = (
            np.bincount(np.concatenate(self.landmarks), minlength=1 << _HASH_BITS) > 0
        )
        return np.cumsum(used) * used

    @cached_property
    def _landmark_presence(self) -> np.ndarray:
        return self._presence(self.landmarks)

    def __reduce__(self):
        """Pickle without the large cached presence matrix; tasks rebuild it from the landmarks."""
        return LandmarkKernel, (self.landmarks, self.longest_ngram)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier, possibly empty. `coefficients` has shape (landmarks, languages)."""

    languages: tuple[str, ...] = ()
    kernel: LandmarkKernel | None = None
    coefficients: np.ndarray | None = None

    def transform(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred` and `score` for each `text`, replacing any columns with those names.

        Rows are scored independently on their full text, so duplicate rows get identical results
        and empty input gives empty output. The score is the top softmax probability (0 to 1), with
        ties broken alphabetically by language. A text that is null or has no letters gets `und`
        and 0, as does every text if the model has no languages.
        """
        return with_struct_fields(docs, self.identify(col("text")))

    def identify(self, text: Column) -> Column:
        return apply_batch_udf(self.predict, text, "lang_pred string, score double")

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        outputs = self.kernel.of_texts(texts) @ self.coefficients
        scores = 1 / np.exp(_SHARPNESS * (outputs - outputs.max(1, keepdims=True))).sum(
            1
        )
        letter_flags = (any(map(str.isalpha, text or "")) for text in texts)
        return [
            (self.languages[best], score) if has_letter else (UNDETERMINED, 0.0)
            for has_letter, best, score in zip(
                letter_flags, outputs.argmax(1), scores, strict=True
            )
        ]


@dataclass(frozen=True)
class LanguageLearner:
    """Fits a `LanguageModel` on at most `max_docs` documents, balanced across languages."""

    max_docs: int = 8000
    landmarks: int = 256
    longest_ngram: int = 3
    ridge: float = 0.1

    def fit(self, docs: DataFrame) -> LanguageModel:
        """Fit on rows that have a `doc_id`, a `lang` and a `text` with at least one letter."""
        sample = sample_labelled_texts(docs, docs, col("lang"), self.max_docs)
        sample = sample.filter(col("text").rlike(r"\p{L}"))
        max_n = self.longest_ngram
        buckets = apply_batch_udf(
            lambda texts: [hash_ngrams(text, max_n) for text in texts],
            col("text"),
            "array<long>",
        )
        landmark_ids = balanced_sample(
            sample.select("doc_id", "label"), ["doc_id"], self.landmarks
        )
        landmark_docs = sample.join(broadcast(landmark_ids), "doc_id", "left_semi")
        landmarks = sorted(landmark_docs.select("doc_id", "label", buckets).collect())
        if not landmarks:
            return LanguageModel()
        languages = tuple(sorted({row.label for row in landmarks}))
        kernel = LandmarkKernel(
            [np.array(row[2], np.uint16) for row in landmarks], max_n
        )
        gram, targets = np.hsplit(
            _normal_equations(sample, kernel, languages), [len(landmarks)]
        )
        regularized_gram = gram + self.ridge * kernel.of_slots(kernel.landmarks)
        return LanguageModel(
            languages, kernel, np.linalg.lstsq(regularized_gram, targets)[0]
        )


def _normal_equations(
    sample: DataFrame, kernel: LandmarkKernel, languages: tuple[str, ...]
) -> np.ndarray:
    """Compute [K'K | K'Y] over the sample, where Y is 1 for a text's language and -1 otherwise."""
    shape = len(kernel.landmarks), len(kernel.landmarks) + len(languages)

    def sum_partition(batches: Batches) -> Batches:
        total = np.zeros(shape)
        for batch in batches:
            features = kernel.of_texts(batch["text"].to_pylist())
            one_hot = np.array(batch["label"].to_pylist())[:, None] == np.array(
                languages
            )
            total += features.T @ np.hstack([features, np.where(one_hot, 1.0, -1.0)])
        yield pa.RecordBatch.from_pydict({"total": [total.tobytes()]})

    partial_sums = sample.coalesce(_FITTING_TASKS).mapInArrow(
        sum_partition, "total binary"
    )
    return sum(
        np.frombuffer(row.total).reshape(shape) for row in partial_sums.collect()
    )
