"""Quality classification with an additive model over language-agnostic text statistics."""

import string
from dataclasses import dataclass
from operator import eq

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from kerbside.llm.additive_model import AdditiveModel, Boosting
from kerbside.llm.columns import apply_batch_udf, with_struct_fields
from kerbside.llm.samples import binary_label, sample_labelled_texts

_BYTE_CLASSES = {
    "lower_case_share": string.ascii_lowercase.encode(),
    "upper_case_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "space_share": string.whitespace.encode(),
    "stop_share": b".,;:",
    "exclamation_share": b"!?",
    "symbol_share": b"#*$%&|<>{}[]\\^_~=+@",
    "non_ascii_share": bytes(range(128, 256)),
}
_BYTE_CLASS_MASKS = np.array(
    [np.isin(range(256), list(chars)) for chars in _BYTE_CLASSES.values()], float
)

FEATURES = (
    *_BYTE_CLASSES,
    "n_words",
    "mean_word_bytes",
    "short_word_share",
    "distinct_word_share",
    "doubled_word_share",
    "words_per_line",
    "distinct_line_share",
    "ended_line_share",
    "compressed_share",
)


@dataclass(frozen=True)
class QualityModel:
    """An additive model over `FEATURES`. A score of at least `threshold` predicts good quality."""

    tables: AdditiveModel
    threshold: float

    def transform(self, docs: DataFrame) -> DataFrame:
        """Add `score` (0 to 1) and `predicted`, replacing any columns with those names.

        Rows are scored independently on their full `text`, so duplicate rows get identical results
        and empty input gives empty output. Null text is scored as empty. A model fitted without
        any labels returns 0.5.
        """
        scored = with_struct_fields(
            docs, struct(self.score(col("text")).alias("score"))
        )
        return scored.withColumn(
            "predicted", (col("score") >= self.threshold).cast("int")
        )

    def score(self, text: Column) -> Column:
        return apply_batch_udf(
            lambda texts: self.tables.probabilities(measure(texts)), text, "double"
        )


@dataclass(frozen=True)
class QualityLearner:
    """Fits a `QualityModel` on a class-balanced sample of at most `max_docs` documents.

    Sample weights restore the original class proportions, so scores can be read as probabilities.
    """

    max_docs: int = 20_000
    boosting: Boosting = Boosting()
    threshold: float = 0.3

    def fit(self, docs: DataFrame, labels: DataFrame) -> QualityModel:
        """Fit on documents whose `doc_id` has a `quality` of 0 or 1 in `labels`."""
        sample = sample_labelled_texts(
            docs, labels, binary_label("quality"), self.max_docs
        )
        features = apply_batch_udf(
            lambda texts: list(measure(texts)), col("text"), "array<double>"
        )
        rows = (
            sample.withColumn("features", features)
            .drop("text")
            .toArrow()
            .sort_by("doc_id")
        )
        matrix = np.reshape(rows["features"].to_pylist(), (-1, len(FEATURES)))
        model = self.boosting.fit(
            matrix, rows["label"].to_numpy(), rows["weight"].to_numpy()
        )
        return QualityModel(model, self.threshold)


def measure(texts: list[str | None]) -> np.ndarray:
    """Compute one row of `FEATURES` per text. A text without words gets all zeros."""
    matrix = np.zeros((len(texts), len(FEATURES)))
    compressor = zstandard.ZstdCompressor(level=1)
    for row, text in zip(matrix, texts, strict=True):
        data = (text or "").encode()
        if words := data.split():
            word_lengths = np.fromiter(map(len, words), np.int64, len(words))
            lines = [line for line in map(bytes.strip, data.split(b"\n")) if line]
            byte_counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
            row[:] = (
                *_BYTE_CLASS_MASKS @ byte_counts / len(data),
                len(words),
                word_lengths.sum() / len(words),
                np.count_nonzero(word_lengths <= 3) / len(words),
                len(set(words)) / len(words),
                sum(map(eq, words, words[1:])) / len(words),
                len(words) / len(lines),
                len(set(lines)) / len(lines),
                sum(line[-1] in b".!?" for line in lines) / len(lines),
                len(compressor.compress(data)) / len(data),
            )
    return matrix
