"""Parse chat transcripts of any format into turns and render them in a canonical format.

A hidden Markov model labels a transcript line by line. A line's hidden state is its speaker's role
and whether it starts a turn. Its observations are the speaker marker, if any, and a few layout
features. This lets Viterbi decoding recover roles even when markers are names, are missing, or are
only quoted. The model is fitted from counts collected in a single pass over all examples.
"""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    desc,
    format_string,
    inline,
    lit,
    replace,
    struct,
    when,
)

from kerbside.llm.columns import apply_batch_udf, with_struct_fields
from kerbside.runtime import checkpoint_dataframe, collect_bounded

TURNS_SCHEMA = "array<struct<role: string, text: string>>"
FEATURES = ("speaker", "speaker_order", "context", "length", "ending")
DEFAULT_ROLE = "user"

_SPEAKER_NAME_PATTERN = r"([^\W\d_][\w.-]{0,19}(?: \d{1,2})?)"
# Matches "Name:", "[Name]" and "<Name>", with optional heading, quote or bold markup and timestamp.
_SPEAKER_MARKER_REGEX = re.compile(
    r"(?:[#>*]{1,4} ?)?(?:\[\d\d?:\d\d(?::\d\d)?\] )?"
    rf"(?:{_SPEAKER_NAME_PATTERN}(?:\*\*)?:(?:\*\*)?|\[{_SPEAKER_NAME_PATTERN}\]:?|<{_SPEAKER_NAME_PATTERN}>)(?:\s|$)"
)
_NO_SPEAKER, _UNKNOWN = "", "?"
_TRANSITION = -1
_MAX_COUNTS = 1_000_000
_SMOOTHING = 0.1


def line_features(lines: list[str]) -> list[tuple[str, ...]]:
    """Extract the `FEATURES` for each line of a transcript."""
    features = []
    speaker_ranks = {}
    last_speaker = None
    context = "first"
    for line in lines:
        marker = _SPEAKER_MARKER_REGEX.match(line) if context != "code" else None
        speaker = marker[marker.lastindex].lower() if marker else _NO_SPEAKER
        body = line[marker.end() if marker else 0 :].strip()
        speaker_order = ""
        if marker:
            rank = min(speaker_ranks.setdefault(speaker, len(speaker_ranks)), 3)
            speaker_order = "again" if speaker == last_speaker else str(rank)
            last_speaker = speaker
        ending = body[-1:] if body[-1:] in ".?!:" else "other"
        features.append(
            (
                speaker,
                speaker_order,
                context,
                str(min(len(body).bit_length(), 12)),
                ending,
            )
        )
        in_code = (context == "code") != (line.count("```") % 2 == 1)
        context = "code" if in_code else "after text" if line.strip() else "after blank"
    return features


@dataclass(frozen=True)
class TranscriptModel:
    """Hidden Markov model where state 2r starts a turn of role r and state 2r + 1 continues it.

    All values are log probabilities. The extra last row of `transitions` is the initial state
    distribution. `emissions` maps each feature's values to their likelihood in every state. A model
    with no roles parses a transcript as a single user turn.
    """

    roles: tuple[str, ...] = ()
    transitions: np.ndarray | None = None
    emissions: tuple[dict[str, np.ndarray], ...] = field(default=(), repr=False)

    def transform(self, transcripts: DataFrame) -> DataFrame:
        """Parse `transcript` into `turns` and render them as `chat`, overwriting both columns.

        Turn text excludes the speaker marker and surrounding whitespace. Each row is parsed
        independently and in full, so duplicate rows get identical results and empty input gives
        empty output. A null or blank transcript has no turns and an empty chat. Ties are broken
        by role name in ascending order.
        """
        turns = apply_batch_udf(
            lambda batch: list(map(self.parse, batch)), col("transcript"), TURNS_SCHEMA
        )
        parsed_df = with_struct_fields(transcripts, struct(turns.alias("turns")))
        return parsed_df.withColumn("chat", render_chat(col("turns")))

    def parse(self, transcript: str | None) -> list[tuple[str, str]]:
        text = (transcript or "").strip()
        if not text or not self.roles:
            return [(DEFAULT_ROLE, text)] if text else []
        lines, turns = text.split("\n"), []
        features = line_features(lines)
        for line, (speaker, *_), state in zip(
            lines, features, self.decode(features), strict=True
        ):
            if state % 2 == 0:
                turns.append((self.roles[state // 2], []))
                line = (
                    line[_SPEAKER_MARKER_REGEX.match(line).end() :] if speaker else line
                )
            turns[-1][1].append(line)
        return [(role, "\n".join(turn_lines).strip()) for role, turn_lines in turns]

    def decode(self, features: list[tuple[str, ...]]) -> list[int]:
        """Return the most likely state sequence using the Viterbi algorithm."""
        scores = self.transitions[-1] + self.likelihoods(features[0])
        backpointers = []
        for observation in features[1:]:
            candidate_scores = scores[:, None] + self.transitions[:-1]
            backpointers.append(candidate_scores.argmax(0))
            scores = candidate_scores.max(0) + self.likelihoods(observation)
        path = [int(scores.argmax())]
        for prev_states in reversed(backpointers):
            path.append(int(prev_states[path[-1]]))
        return path[::-1]

    def likelihoods(self, observation: tuple[str, ...]) -> np.ndarray:
        pairs = zip(self.emissions, observation, strict=True)
        return sum(table.get(value, table[_UNKNOWN]) for table, value in pairs)


def fit_transcript_model(
    examples: DataFrame, max_speakers: int = 1000
) -> TranscriptModel:
    """Fit a model from the state and feature counts in `turns`, an array of (role, raw text).

    Joining the texts with newlines, markers included, gives the transcript. Turns with a null role
    or text are skipped. The `max_speakers` most frequent markers are learned individually, and the
    rest are pooled as the unknown speaker.
    """
    events = apply_batch_udf(
        lambda batch: list(map(_count_events, batch)),
        col("turns"),
        "array<struct<role: string, continues: int, feature: int, value: string, n: bigint>>",
    )
    grouped_events = examples.select(inline(events)).groupBy(
        "role", "continues", "feature", "value"
    )
    counts_df = checkpoint_dataframe(grouped_events.agg(F.sum("n").alias("n")))
    speaker_counts_df = (
        counts_df.filter("feature = 0").groupBy("value").agg(F.sum("n").alias("n"))
    )
    top_speakers = (
        speaker_counts_df.orderBy(desc("n"), "value").limit(max_speakers).collect()
    )
    in_vocabulary = (col("feature") != 0) | col("value").isin(
        _NO_SPEAKER, *dict(top_speakers)
    )
    pooled_df = counts_df.withColumn(
        "value", when(in_vocabulary, col("value")).otherwise(_UNKNOWN)
    )
    totals_df = pooled_df.groupBy("role", "continues", "feature", "value").agg(
        F.sum("n")
    )
    return _estimate_model(collect_bounded(totals_df, _MAX_COUNTS))


def render_chat(turns: Column) -> Column:
    """Render turns as ChatML, escaping `<|` as `< |` so that text cannot inject a turn."""

    def render_turn(turn: Column) -> Column:
        text = replace(turn["text"], lit("<|"), lit("< |"))
        return format_string("<|im_start|>%s\n%s<|im_end|>\n", turn["role"], text)

    return array_join(F.transform(turns, render_turn), "")


def _count_events(turns: list[dict] | None) -> list[tuple]:
    """Count transitions and emissions as (role, continues, feature, value, count) tuples.

    For a transition, the value is the previous state.
    """
    lines = [
        (turn["role"], line_index, line)
        for turn in turns or []
        if turn and None not in (turn["role"], turn["text"])
        for line_index, line in enumerate(turn["text"].split("\n"))
    ]
    counts, prev_state = Counter(), ""
    for (role, line_index, _), observation in zip(
        lines, line_features([item[2] for item in lines]), strict=True
    ):
        continues = min(line_index, 1)
        counts.update(
            (role, continues, *pair)
            for pair in enumerate((prev_state, *observation), _TRANSITION)
        )
        prev_state = f"{continues}{role}"
    return [(*event, n) for event, n in counts.items()]


def _estimate_model(counts: list[tuple]) -> TranscriptModel:
    roles = tuple(sorted({role for role, *_ in counts}))
    if not roles:
        return TranscriptModel()
    tables = defaultdict(
        lambda: defaultdict(lambda: np.full(2 * len(roles), _SMOOTHING))
    )
    for role, continues, feature, value, n in counts:
        tables[feature][value][2 * roles.index(role) + continues] += n
    states = [f"{continues}{role}" for role in roles for continues in (0, 1)]
    transition_counts = np.array(
        [tables[_TRANSITION][prev_state] for prev_state in [*states, ""]]
    )
    from_state, to_state = np.indices(transition_counts.shape)
    is_allowed = (to_state % 2 == 0) | (from_state // 2 == to_state // 2)
    transition_probs = transition_counts / (transition_counts * is_allowed).sum(
        1, keepdims=True
    )

    def to_log_probs(table: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        # An unseen value is most likely a new speaker, so favor the states that start a turn.
        table[_UNKNOWN][::2] += 1
        total = sum(table.values())
        return {
            value: np.log(state_counts / total) for value, state_counts in table.items()
        }

    emissions = tuple(to_log_probs(tables[feature]) for feature in range(len(FEATURES)))
    return TranscriptModel(
        roles, np.where(is_allowed, np.log(transition_probs), -np.inf), emissions
    )
