import pytest

from kerbside.llm.language import LanguageLearner, LanguageModel
from kerbside.llm.model_files import load_model, save_model
from kerbside.llm.quality import QualityLearner
from kerbside.llm.toxicity import ToxicityLearner
from kerbside.llm.transcripts import TURNS_SCHEMA, fit_transcript_model
from kerbside.runtime import create_local_dataframe
from tests.llm.made_up_corpus import EDGE_CASE_TEXTS, generate_text, words

# The insult and the chat turns are synthetic test data.
CHAT = [("user", "Q: Why?"), ("assistant", "A: Because.\nThat is all.")]
TEXTS = [
    *EDGE_CASE_TEXTS[:9],
    generate_text(1),
    generate_text(2, 9, "east"),
    "You blörk!",
    "Q: How?\nA: So.\nSee?",
]


def corpus(spark):
    rows = [
        (
            doc_id,
            generate_text(doc_id, 20, "east" if doc_id % 2 else "north"),
            doc_id % 2,
        )
        for doc_id in range(40)
    ]
    docs = create_local_dataframe(
        spark, rows, "doc_id bigint, text string, quality int"
    )
    return docs.selectExpr("*", "string(quality) AS lang")


def quality(spark):
    return QualityLearner(threshold=0.4).fit(corpus(spark), corpus(spark))


def language(spark):
    return LanguageLearner(landmarks=8).fit(corpus(spark))


def no_language(spark):
    return LanguageModel()


def toxicity(spark):
    rows = [([*words(seed, 2), "blörk"], [0, 0, 1], "toxic") for seed in range(20)]
    tagged_df = create_local_dataframe(
        spark, rows, "words array<string>, tags array<int>, kind string"
    )
    return ToxicityLearner().fit_tagged(tagged_df)


def transcripts(spark):
    return fit_transcript_model(
        create_local_dataframe(spark, [(CHAT,)] * 5, f"turns {TURNS_SCHEMA}")
    )


@pytest.mark.parametrize("fit", [quality, language, no_language, toxicity, transcripts])
def test_save_load_round_trip_preserves_predictions(spark, tmp_path, fit):
    model = fit(spark)
    path = str(tmp_path / "model.json")
    save_model(spark, model, path)
    df = create_local_dataframe(
        spark, zip(TEXTS, TEXTS, strict=True), "text string, transcript string"
    )
    assert (
        load_model(spark, path).transform(df).collect() == model.transform(df).collect()
    )


@pytest.mark.parametrize(
    "content",
    ['{"format": 0}', '{"format": 1, "model": {"kind": "Other", "fields": {}}}'],
)
def test_unsupported_files_are_rejected_and_not_overwritten(spark, tmp_path, content):
    path = tmp_path / "model.json"
    path.write_text(content)
    with pytest.raises(ValueError, match="format 1|kind Other"):
        load_model(spark, str(path))
    with pytest.raises(Exception, match="exists"):
        save_model(spark, LanguageModel(), str(path))
    assert path.read_text() == content
