import numpy as np
import pytest
from pyspark.sql.functions import lit

from kerbside.llm import queries
from kerbside.llm.language import LandmarkKernel, LanguageLearner, hash_ngrams
from kerbside.llm.tables import read_table
from kerbside.runtime import create_local_dataframe
from tests.llm.made_up_corpus import SYLLABLES, generate_text, with_conflicting_columns

LANGUAGES = sorted(SYLLABLES)


def make_labelled_rows(
    n_rows: int, first: int = 0, size: int = 25
) -> list[tuple[int, str, str]]:
    doc_languages = (
        (doc_id, LANGUAGES[doc_id % 3]) for doc_id in range(first, first + n_rows)
    )
    return [
        (doc_id, generate_text(doc_id, size, lang), lang)
        for doc_id, lang in doc_languages
    ]


def make_labelled_df(spark, rows):
    return create_local_dataframe(
        spark, rows, "doc_id bigint, text string, lang string"
    )


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (900, None, "north"),
        (901, "123", "digits"),
        (902, "abc", None),
        (None, "abc", "x"),
    ]
    docs = with_conflicting_columns(
        make_labelled_df(
            spark, [*make_labelled_rows(150), *make_labelled_rows(5), *edge_cases]
        )
    )
    return LanguageLearner(landmarks=30).fit(docs)


def test_kernel_equals_cosine_similarity_of_ngram_sets():
    def extract_ngrams(text):
        padded = f" {text.lower()} "
        return {
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        }

    texts = ["Banana band", "bandana", "да ко", "a"]
    ngram_sets = list(map(extract_ngrams, texts))
    expected = [
        [len(a & b) / (len(a) * len(b)) ** 0.5 for b in ngram_sets[:2]]
        for a in ngram_sets
    ]
    kernel = LandmarkKernel([hash_ngrams(text, 3) for text in texts[:2]], 3)
    np.testing.assert_allclose(kernel.of_texts(texts), expected)


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    rows = make_labelled_rows(24)
    test_texts = [text for _, text, _ in make_labelled_rows(6, first=100)]
    fitted_model = LanguageLearner(ridge=0.3).fit(make_labelled_df(spark, rows))
    kernel = LandmarkKernel([hash_ngrams(text, 3) for _, text, _ in rows], 3)
    targets = [[1 if label == lang else -1 for lang in LANGUAGES] for *_, label in rows]
    dual_coef = np.linalg.solve(
        kernel.of_slots(kernel.landmarks) + 0.3 * np.eye(24), targets
    )
    scores = fitted_model.kernel.of_texts(test_texts) @ fitted_model.coefficients
    np.testing.assert_allclose(
        scores, kernel.of_texts(test_texts) @ dual_coef, atol=1e-6
    )


def test_classifies_short_unseen_texts_and_scores_unknown_languages_low(model):
    _, texts, languages = zip(*make_labelled_rows(90, first=1000, size=3), strict=True)
    assert model.languages == tuple(LANGUAGES)
    assert tuple(lang for lang, _ in model.predict(list(texts))) == languages
    (_, unknown_score), (_, known_score) = model.predict(
        ["今日は晴れです", generate_text(5000)]
    )
    assert unknown_score < 0.45 and known_score > 0.95


def test_prediction_does_not_truncate_long_text(model):
    assert (
        model.predict(["kakaka " * 50_000 + generate_text(1, 300, "east")])[0][0]
        == "east"
    )


def test_predicts_undetermined_without_language_labels(odd_docs, no_docs):
    for docs in (odd_docs, no_docs):
        fitted_model = LanguageLearner().fit(
            docs.withColumn("lang", lit(None).cast("string"))
        )
        assert fitted_model.predict([generate_text(1)]) == [("und", 0)]
