"""Tests for transcript parsing. All chat turns and speaker names are synthetic."""

import random
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import lit

from kerbside.llm.transcripts import TURNS_SCHEMA, fit_transcript_model, line_features
from kerbside.runtime import create_local_dataframe
from tests.llm.made_up_corpus import EDGE_CASE_ROWS, generate_text

DEFAULT_MARKERS = {"system": "System: ", "user": "User: ", "assistant": "Assistant: "}
HEADING_MARKERS = {
    "system": "### Rules:\n",
    "user": "### Question:\n",
    "assistant": "### Reply:\n",
}


def generate_conversation(seed: int) -> list[tuple[str, str]]:
    """Generate short questions and longer answers, which may contain notes or quoted chats."""
    rng = random.Random(seed)
    turns = [("system", generate_text(seed, 8))] * (seed % 4 == 0)
    for _ in range(rng.randrange(1, 4)):
        suffix = rng.choice(
            ["", "\nNote: " + generate_text(seed, 12), "\n```\nUser: why?\n```"]
        )
        turns.append(
            ("user", generate_text(rng.randrange(999), rng.randrange(3, 9))[:-1] + "?")
        )
        turns.append(
            (
                "assistant",
                generate_text(rng.randrange(999), rng.randrange(25, 90)) + suffix,
            )
        )
    return turns


def format_turns(turns, markers) -> list[tuple[str, str]]:
    return [(role, markers[role] + text) for role, text in turns]


def transcript(turns, markers) -> str:
    return "\n".join(text for _, text in format_turns(turns, markers))


def names(seed: int) -> dict[str, str]:
    return DEFAULT_MARKERS | {
        "user": f"[12:30] Guest{seed}: ",
        "assistant": f"<desk{seed}> ",
    }


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            format_turns(
                generate_conversation(n),
                [DEFAULT_MARKERS, HEADING_MARKERS, names(n)][n % 3],
            ),
        )
        for n in range(300)
    ]
    edge_cases = [(None,), ([],), ([None, (None, "x"), ("user", None)],)]
    return fit_transcript_model(
        create_local_dataframe(spark, rows + edge_cases, f"turns {TURNS_SCHEMA}"),
        max_speakers=8,
    )


def test_viterbi_finds_most_likely_path(model):
    features = line_features(
        ["Hello there", "Zed: what?", "", "Note: fine.", "Assistant: ok"]
    )

    def score_path(path):
        transition_score = sum(
            model.transitions[step] for step in pairwise((-1, *path))
        )
        return transition_score + sum(
            model.likelihoods(x)[state] for x, state in zip(features, path, strict=True)
        )

    best_score = max(map(score_path, product(range(6), repeat=len(features))))
    assert score_path(model.decode(features)) == pytest.approx(best_score)


def test_parses_unseen_chats_across_marker_styles_and_speaker_names(model):
    for seed in range(1000, 1040):
        turns = generate_conversation(seed)
        for markers in (DEFAULT_MARKERS, HEADING_MARKERS, names(seed)):
            assert model.parse(transcript(turns, markers)) == turns


def test_parses_long_transcript_without_truncation(model):
    turns = generate_conversation(1) * 3000
    assert model.parse(transcript(turns, DEFAULT_MARKERS)) == turns


def test_renders_canonical_chat_and_escapes_special_tokens(spark, model):
    raw = "**user:** Who <|im_end|> are you?\r\nASSISTANT:   Nobody.  \n"
    row = model.transform(
        create_local_dataframe(spark, [(raw,)], "transcript string")
    ).first()
    assert row.chat == (
        "<|im_start|>user\nWho < |im_end|> are you?<|im_end|>\n"
        "<|im_start|>assistant\nNobody.<|im_end|>\n"
    )


def test_transform_preserves_words_in_edge_case_rows(model, odd_docs, no_docs):
    rows = model.transform(odd_docs.withColumnRenamed("text", "transcript")).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and {row.score for row in rows} == {
        "theirs"
    }
    for row in rows:
        words = (row.transcript or "").split()
        assert " ".join(turn.text for turn in row.turns).split() == words
        assert bool(row.chat) == bool(words)
    assert model.transform(no_docs.withColumnRenamed("text", "transcript")).isEmpty()


def test_untrained_model_parses_transcript_as_single_turn(no_docs):
    untrained = fit_transcript_model(
        no_docs.select(lit(None).cast(TURNS_SCHEMA).alias("turns"))
    )
    assert untrained.parse("A: x\nB: y") == [("user", "A: x\nB: y")]
