"""Detect toxic spans and score documents with a word-level conditional random field (CRF).

The CRF assigns each word a probability of being toxic. A document's *evidence* is the expected
number of toxic words in the spans of its most toxic passage, and the decision threshold is
calibrated on document labels. As a result, a few ambiguous words scattered across a long text do
not accumulate, and an abusive passage is not diluted by the surrounding text.
"""

from dataclasses import dataclass, replace

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from kerbside.llm.columns import apply_batch_udf, with_struct_fields
from kerbside.llm.crf import Chain, Crf, fit_crf, minimise
from kerbside.llm.samples import balanced_sample, binary_label, sample_labelled_texts
from kerbside.llm.toxic_words import (
    WORD_PATTERN,
    find_toxic_words,
    tag_windows,
    extract_words,
)
from kerbside.runtime import checkpoint_dataframe

_RESULT_SCHEMA = "score double, predicted int, spans array<struct<start: int, end: int, score: double>>"
_WORD_REGEX = regex.compile(WORD_PATTERN)
_SPAN_THRESHOLD = 0.5
_CURVE_PENALTY = 0.01


@dataclass(frozen=True)
class ScoreCurve:
    """Increasing logistic curve over log(1 + evidence), equal to 0.5 when evidence is `midpoint`."""

    midpoint: float = _SPAN_THRESHOLD
    slope: float = 10.0

    def __call__(self, evidence: float) -> float:
        return 1 / (1 + ((1 + self.midpoint) / (1 + evidence)) ** self.slope)

    @classmethod
    def fit(
        cls, evidence: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> "ScoreCurve":
        """Fit by logistic regression, clamping `midpoint` so documents without spans are never toxic.

        Return the default curve if a class is missing, no document has a span, or the fitted slope
        is not positive.
        """
        if len(set(labels)) < 2 or evidence.max() < _SPAN_THRESHOLD:
            return cls()
        features = np.column_stack([np.ones(len(labels)), np.log1p(evidence)])
        scaled_weights = weights / weights.mean()

        def loss_and_gradient(coefs: np.ndarray) -> tuple[float, np.ndarray]:
            log_odds = features @ coefs
            log_partition = np.logaddexp(0, log_odds)
            loss = (
                scaled_weights @ (log_partition - labels * log_odds)
                + _CURVE_PENALTY / 2 * coefs @ coefs
            )
            residuals = scaled_weights * (np.exp(log_odds - log_partition) - labels)
            return loss, residuals @ features + _CURVE_PENALTY * coefs

        intercept, slope = minimise(loss_and_gradient, np.array([0.0, 1.0]), 100)
        if slope <= 0:
            return cls()
        return cls(
            max(float(np.expm1(-intercept / slope)), _SPAN_THRESHOLD), float(slope)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Scores each document by its most toxic passage, a sliding window of `passage_words` words."""

    tagger: Crf
    passage_words: int = 200
    curve: ScoreCurve = ScoreCurve()

    def transform(self, docs_df: DataFrame) -> DataFrame:
        """Add `score`, `predicted` and `spans`, replacing any existing columns with those names.

        A span is a run of words that each have a toxic probability of at least 0.5. It holds the
        code point offsets `start` and `end` (exclusive) into `text`, and its highest word
        probability as `score`. The document score is the curve applied to its evidence, and
        `predicted` is 1 for scores of at least 0.5. Spans are returned even when `predicted` is 0.

        Each row is scored independently on its full text, so duplicates get identical results and
        empty input gives empty output. Text that is null or has no words scores 0.
        """
        return with_struct_fields(
            docs_df, apply_batch_udf(self.predict, col("text"), _RESULT_SCHEMA)
        )

    def predict(self, texts: list[str | None]) -> list[tuple[float, int, list]]:
        return list(map(self._judge, texts, self._marginals(texts)))

    def evidence(self, texts: list[str | None]) -> list[float]:
        """Return each text's evidence, which is its highest word probability if it has no spans."""
        return list(map(self._worst_passage, self._marginals(texts)))

    def _marginals(self, texts: list[str | None]) -> list[np.ndarray]:
        raw_words = Chain.of([_WORD_REGEX.findall(text or "") for text in texts])
        words = Chain(
            [word.lower() for word in raw_words.vocabulary],
            raw_words.codes,
            raw_words.bounds,
        )
        return np.split(self.tagger.marginals(words).clip(0, 1), words.bounds[1:])[:-1]

    def _worst_passage(self, marginals: np.ndarray) -> float:
        positions = np.flatnonzero(marginals >= _SPAN_THRESHOLD)
        if not len(positions):
            return marginals.max(initial=0.0)
        prefix_sums = np.append(0, marginals[positions].cumsum())
        return (
            prefix_sums[np.searchsorted(positions, positions + self.passage_words)]
            - prefix_sums[:-1]
        ).max()

    def _judge(
        self, text: str | None, marginals: np.ndarray
    ) -> tuple[float, int, list]:
        score = self.curve(self._worst_passage(marginals)) if len(marginals) else 0.0
        return score, int(score >= 0.5), _extract_spans(text, marginals)


@dataclass(frozen=True)
class ToxicityLearner:
    """Trains a `ToxicityModel` on up to `max_sequences` sequences from up to `max_docs` documents."""

    max_docs: int = 10_000
    max_sequences: int = 9000
    penalty: float = 0.1
    max_steps: int = 100
    passage_words: int = 200

    def fit(self, docs_df: DataFrame, labels_df: DataFrame) -> ToxicityModel:
        """Train on the documents whose `doc_id` has a `toxic` label of 0 or 1.

        Tag the words that predict those labels, train the tagger on them, and calibrate the score
        curve on the tagger's output. If there are no such words, for example when only one class
        is present, the model flags nothing as toxic.
        """
        texts_df = sample_labelled_texts(
            docs_df, labels_df, binary_label("toxic"), self.max_docs
        )
        sample_df = checkpoint_dataframe(
            texts_df.select(
                "doc_id", "label", extract_words(texts_df.text).alias("words")
            )
        )
        model = self.fit_tagged(tag_windows(sample_df, find_toxic_words(sample_df)))
        evidence = apply_batch_udf(model.evidence, col("text"), "double")
        scored_rows = sorted(texts_df.select(evidence, "label", "weight").collect())
        return replace(
            model, curve=ScoreCurve.fit(*np.array(scored_rows, float).reshape(-1, 3).T)
        )

    def fit_tagged(self, tagged_df: DataFrame) -> ToxicityModel:
        """Train on short sequences of lowercase `words` with one 0 or 1 per word in `tags`.

        Sequences are deduplicated, and the sample is balanced by `kind`. With no document labels
        to calibrate on, the model uses the default curve, so any span makes a document toxic.
        """
        sequences_df = tagged_df.select(
            "words", "tags", col("kind").alias("label")
        ).distinct()
        sample_df = balanced_sample(
            checkpoint_dataframe(sequences_df), ["words", "tags"], self.max_sequences
        )
        rows = sorted(sample_df.select("words", "tags").collect())
        tags = np.array([tag for row in rows for tag in row.tags], np.int64)
        words = Chain.of([row.words for row in rows])
        return ToxicityModel(
            fit_crf(words, tags, self.penalty, self.max_steps), self.passage_words
        )


def _extract_spans(
    text: str | None, marginals: np.ndarray
) -> list[tuple[int, int, float]]:
    span_bounds = np.flatnonzero(
        np.diff(marginals >= _SPAN_THRESHOLD, prepend=False, append=False)
    )
    offsets = (
        [match.span() for match in _WORD_REGEX.finditer(text)]
        if len(span_bounds)
        else []
    )
    return [
        (offsets[start][0], offsets[end - 1][1], marginals[start:end].max())
        for start, end in span_bounds.reshape(-1, 2)
    ]
