import random
from itertools import product

import numpy as np
import pytest

from kerbside.llm import queries
from kerbside.llm.crf import Chain, Crf, fit_crf, word_features
from kerbside.llm.tables import read_table
from kerbside.llm.toxic_words import find_toxic_words
from kerbside.llm.toxicity import ScoreCurve, ToxicityLearner
from kerbside.runtime import create_local_dataframe
from tests.llm.made_up_corpus import VERY_LONG_TEXT, documents, generate_text, words

# Synthetic test data.
INSULTS = ("grobnik", "snarfle", "blörk")
SEQUENCES = [list("abcab"), [], list("c"), list("bbacabca"), list("aa")]


def labels(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id bigint, toxic int")


def compute_tagging_probabilities(crf: Crf, sequence: list[str]) -> dict[tuple, float]:
    """Compute the probability of every tag sequence by brute-force enumeration."""
    log_odds = [
        sum(crf.weights.get(name, 0) for name in word_features(word))
        for word in sequence
    ]
    weights = {
        tags: np.exp(
            np.dot(tags, log_odds)
            + sum(crf.transitions[x] for x in zip((2, *tags), tags))
        )
        for tags in product((0, 1), repeat=len(sequence))
    }
    return {tags: weight / sum(weights.values()) for tags, weight in weights.items()}


@pytest.fixture(scope="module")
def model(spark):
    """Fit on texts with an insult in every fifth, plus 60 toxic near-duplicates with a rare word."""
    rng, texts = random.Random(0), [words(seed, 40) for seed in range(500)]
    for text in texts[::5]:
        text[rng.randrange(40)] = rng.choice(INSULTS)
    texts += [
        [*words(-1, 30), "heliotrope", "wallpaper", "snarfle", f"n{n}"]
        for n in range(60)
    ]
    label_rows = [
        (doc_id, int(doc_id % 5 == 0 or doc_id >= 500)) for doc_id in range(len(texts))
    ]
    docs = documents(
        spark, [*enumerate(map(" ".join, texts)), (600, None), (None, "x")]
    )
    return ToxicityLearner().fit(
        docs, labels(spark, [*label_rows, *label_rows[:9], (600, 1), (1, None)])
    )


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    crf = Crf(
        {f"={word}": 2 * rng.normal() for word in "abc"}, 2 * rng.normal(size=(3, 2))
    )
    expected = [
        sum(
            np.array(tags) * prob
            for tags, prob in compute_tagging_probabilities(crf, seq).items()
        )
        for seq in SEQUENCES
    ]
    np.testing.assert_allclose(
        crf.marginals(Chain.of(SEQUENCES)), np.concatenate(expected)
    )


def test_fit_crf_maximises_penalised_likelihood():
    rng = np.random.default_rng(1)
    tags = [tuple(rng.integers(2, size=len(seq)).tolist()) for seq in SEQUENCES]
    fitted = fit_crf(
        Chain.of(SEQUENCES), np.array(sum(tags, ())), penalty=0.5, max_steps=200
    )

    def penalised_log_likelihood(crf: Crf) -> float:
        probs = [
            compute_tagging_probabilities(crf, seq)[seq_tags]
            for seq, seq_tags in zip(SEQUENCES, tags, strict=True)
        ]
        squared_norm = np.square(
            [*crf.weights.values(), *crf.transitions.ravel()]
        ).sum()
        return np.log(probs).sum() - 0.25 * squared_norm

    for _ in range(20):
        weights = {
            name: value + 0.01 * rng.normal() for name, value in fitted.weights.items()
        }
        perturbed = Crf(weights, fitted.transitions + 0.01 * rng.normal(size=(3, 2)))
        assert penalised_log_likelihood(perturbed) < penalised_log_likelihood(fitted)


def test_fit_tagged_learns_context_dependent_spans(spark):
    rows = [
        row
        for seed in range(60)
        for before, after in [words(seed, 2)]
        for row in (
            ([before, "rotten", "egg", after], [0, 1, 1, 0], "toxic"),
            ([before, "egg", after], [0, 0, 0], "clean"),
        )
    ]
    tagged_df = create_local_dataframe(
        spark, rows, "words array<string>, tags array<int>, kind string"
    )
    toxic_result, clean_result = (
        ToxicityLearner().fit_tagged(tagged_df).predict(["A rotten egg!", "An egg."])
    )
    assert [span[:2] for span in toxic_result[2]] == [(2, 12)] and clean_result[1:] == (
        0,
        [],
    )


def test_span_offsets_locate_insults_in_unicode_and_long_texts(spark, model):
    texts = [
        "😀 İt is «BLÖRK», you,snarfle!",
        f"{VERY_LONG_TEXT} grobnik",
        "A heliotrope.",
    ]
    rows = sorted(model.transform(documents(spark, enumerate(texts))).collect())
    span_texts = [[row.text[start:end] for start, end, _ in row.spans] for row in rows]
    assert span_texts == [["BLÖRK", "snarfle"], ["grobnik"], []]
    assert 1 > rows[0].score > rows[1].score > 0.5 > rows[2].score


def test_learns_per_passage_insult_threshold_from_labels(spark):
    def make_text(seed, num_insults):
        rng, tokens = random.Random(seed), words(seed, 40)
        for position in rng.sample(range(40), num_insults):
            tokens[position] = rng.choice(INSULTS)
        return " ".join(tokens)

    insult_counts = [3] * 100 + [1] * 20 + [0] * 380
    docs = documents(
        spark,
        [(doc_id, make_text(doc_id, n)) for doc_id, n in enumerate(insult_counts)],
    )
    labels_df = labels(
        spark, [(doc_id, int(n == 3)) for doc_id, n in enumerate(insult_counts)]
    )
    sparse_insult_text = " grobnik ".join(generate_text(seed, 300) for seed in range(9))
    unseen_texts = [
        make_text(900, 1),
        sparse_insult_text,
        make_text(901, 3),
        f"{VERY_LONG_TEXT} {make_text(901, 3)}",
    ]
    results = ToxicityLearner().fit(docs, labels_df).predict(unseen_texts)
    assert [predicted for _, predicted, _ in results] == [0, 0, 1, 1]
    assert [len(spans) for *_, spans in results[:2]] == [1, 8]


def test_score_curve_is_recovered_from_weighted_sample_and_non_decreasing():
    rng = np.random.default_rng(0)
    true_curve = ScoreCurve(midpoint=2, slope=3)
    evidence = rng.exponential(2, 40_000)
    toxic = (rng.random(40_000) < true_curve(evidence)).astype(float)
    sample_mask = (toxic == 1) | (rng.random(40_000) < 0.25)
    fitted = ScoreCurve.fit(
        evidence[sample_mask], toxic[sample_mask], 4 - 3 * toxic[sample_mask]
    )
    assert (fitted.midpoint, fitted.slope) == pytest.approx((2, 3), rel=0.05)
    assert ScoreCurve.fit(evidence, 1 - toxic, np.ones(40_000)) == ScoreCurve()


@pytest.mark.parametrize("marks", [[], [(50, 0)], [(50, 1), (0, 1)], [(0, 1), (1, 0)]])
def test_uninformative_labels_yield_no_detections(spark, odd_docs, marks):
    fitted = ToxicityLearner().fit(odd_docs, labels(spark, marks))
    assert fitted.predict([generate_text(5)])[0][1:] == (0, [])


def test_rare_words_in_single_large_toxic_document_are_not_flagged(spark):
    rare_words = [f"{word}{i}" for i, word in enumerate(words(0, 50_000))]
    rows = [
        (0, 1, rare_words),
        *((doc_id, 0, words(doc_id, 40)) for doc_id in range(1, 100)),
    ]
    sample_df = create_local_dataframe(
        spark, rows, "doc_id bigint, label int, words array<string>"
    )
    assert find_toxic_words(sample_df) == set()
