import numpy as np
import pytest

from kerbside.llm import queries
from kerbside.llm.additive_model import Boosting
from kerbside.llm.quality import FEATURES, QualityLearner, measure
from kerbside.llm.tables import read_table
from kerbside.runtime import create_local_dataframe
from tests.llm.made_up_corpus import documents, generate_text, words


def labels(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id bigint, quality int")


def test_computes_expected_features_for_short_text():
    features = dict(
        zip(FEATURES, measure(["Go go go!\n\n12 é#\nGo go go!"])[0], strict=True)
    )
    assert [features[name] for name in FEATURES[8:-1]] == pytest.approx(
        [8, 19 / 8, 1, 5 / 8, 0, 8 / 3, 2 / 3, 2 / 3]
    )
    assert [27 * features[name] for name in FEATURES[:8]] == pytest.approx(
        [10, 2, 2, 8, 0, 2, 1, 2]
    )
    assert not measure([None, "", " \n"]).any()


def test_boosting_recovers_feature_shape_functions():
    rng = np.random.default_rng(0)
    x = np.column_stack([rng.uniform(-2, 2, (20_000, 2)), np.ones(20_000)])
    true_log_odds = x[:, 0] ** 2 - 1 + np.where(x[:, 1] > 0, 1, -1)
    y = (rng.random(20_000) < 1 / (1 + np.exp(-true_log_odds))).astype(int)
    model = Boosting(cycles=150, pairs=0).fit(x, y, np.ones(20_000))
    assert np.abs(model.log_odds(x) - true_log_odds).mean() < 0.15


def test_pairwise_term_learns_xor_interaction():
    x = np.random.default_rng(0).normal(size=(6000, 5))
    y = ((x[:, 1] > 0) != (x[:, 3] > 0)).astype(int)
    train_data = x[:4000], y[:4000], np.ones(4000)
    baseline_model = Boosting(pairs=0).fit(*train_data)
    pairwise_model = Boosting(pairs=1).fit(*train_data)
    assert pairwise_model.terms[-1].features == (1, 3)
    assert ((baseline_model.log_odds(x[4000:]) > 0) == y[4000:]).mean() < 0.6
    assert ((pairwise_model.log_odds(x[4000:]) > 0) == y[4000:]).mean() > 0.95


def test_balanced_sampling_preserves_class_prior(spark):
    docs = documents(spark, [(doc_id, "Always the same.") for doc_id in range(1000)])
    labels_df = labels(
        spark, [(doc_id, int(doc_id % 10 > 0)) for doc_id in range(1000)]
    )
    scored_df = QualityLearner(max_docs=40).fit(docs, labels_df).transform(docs)
    assert scored_df.first().score == pytest.approx(0.9, abs=0.01)


def test_rejects_junk_even_after_long_high_quality_prefix(spark):
    def generate_junk(seed, n_words=60):
        return "### ".join(words(seed, n_words))

    docs = documents(
        spark,
        [
            (doc_id, generate_text(doc_id) if doc_id % 2 else generate_junk(doc_id))
            for doc_id in range(200)
        ],
    )
    model = QualityLearner().fit(
        docs, labels(spark, [(doc_id, doc_id % 2) for doc_id in range(200)])
    )
    texts = [
        generate_text(500),
        generate_junk(500),
        generate_text(501, 2000),
        generate_text(501, 2000) + generate_junk(501, 100_000),
    ]
    rows = sorted(model.transform(documents(spark, enumerate(texts))).collect())
    assert [row.predicted for row in rows] == [1, 0, 1, 0]


def test_score_defaults_to_half_without_labels(spark, odd_docs):
    scored_df = QualityLearner().fit(odd_docs, labels(spark, [])).transform(odd_docs)
    assert scored_df.select("score", "predicted").distinct().collect() == [(0.5, 1)]
