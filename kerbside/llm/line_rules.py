"""Line-level cleaning: remove lines that fail a rule, then flag documents by the fraction removed.

Everything here is a column expression, so a corpus is cleaned in one scan with no shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from kerbside.llm.columns import let, with_struct_fields

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"

SENTENCE_END_PATTERN = r"""[.!?…؟।]["'”’»)\]]?(?:[\x20\x09-\x0D]|$)|[。！？]"""
SYMBOL_RUN_PATTERN = r"[#*$%&|<>]+|[!?]{2,}"
MENU_SEPARATOR_PATTERN = r" [|>»›·•/] "
# Common website boilerplate: whole-line navigation links, and legal or technical notice phrases.
LINK_TEXTS = (
    "home",
    "menu",
    "search",
    "skip to content",
    "back to top",
    "read more",
    "next page",
    "previous page",
    "log in",
    "sign in",
    "sign up",
    "contact us",
    "share this",
)
NOTICE_PHRASES = (
    "all rights reserved",
    "©",
    "licensed under",
    "released under the",
    "privacy policy",
    "cookie policy",
    "use cookies",
    "uses cookies",
    "terms of use",
    "terms of service",
    "enable javascript",
    "subscribe to our",
    "lorem ipsum",
)
LINK_PATTERN = rf"(?i)^\s*(?:{'|'.join(LINK_TEXTS)})[\s.!>»…]*$"
NOTICE_PATTERN = f"(?i){'|'.join(NOTICE_PHRASES)}"


@dataclass(frozen=True)
class LineRules:
    """Cleaning thresholds. Lines are separated by line feeds, and lengths are in code points.

    A non-blank line fails the first of these rules that matches:

    - `navigation`: it is a menu or link text averaging at most `max_entry_chars` per entry;
    - `boilerplate`: it contains a notice phrase and is at most `max_notice_chars` long;
    - `punctuation`: it has no sentence-ending punctuation, or has more than one run of symbols or
      `!?` per `chars_per_mark_run` characters.

    A document is rejected if failed lines exceed `max_loss_percent` of its total line length.
    Independently, it fails the base check if it has fewer than `min_words` words, or if more than
    `max_repeat_percent` of its words are in repeated n-grams of `repeat_window` words.
    """

    max_entry_chars: int = 25
    max_notice_chars: int = 200
    chars_per_mark_run: int = 20
    max_loss_percent: int = 40
    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20


def clean_lines(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Add statistics and cleaning results for each `text`, replacing columns with the same names.

    - From the original text: `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank lines
      that duplicate an earlier one), `n_repeat_words` and `base_failed`.
    - From cleaning: `n_navigation_lines`, `n_boilerplate_lines`, `n_punctuation_lines`,
      `removed_chars`, `clean_text` (the remaining lines, including blank ones) and the `kept` flag.

    Rows are evaluated independently on their full text, so duplicate rows get identical results
    and empty input gives empty output. Null text is treated as empty: its counts are 0, and it
    fails the base check.
    """
    text = coalesce(col("text"), lit(""))
    parsed = struct(
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        transform(split(text, "\n"), lambda line: _evaluate_line(line, rules)).alias(
            "lines"
        ),
        regexp_count(text, lit(SYMBOL_PATTERN)).alias("n_symbols"),
    )
    stats = let(parsed, lambda bound: _compute_text_stats(bound, rules))
    return with_struct_fields(
        docs, let(stats, lambda bound: _with_filter_flags(bound, rules))
    )


def _evaluate_line(line: Column, rules: LineRules) -> Column:
    size = length(line).cast("bigint")
    has_word = line.rlike(WORD_PATTERN)
    n_entries = regexp_count(line, lit(MENU_SEPARATOR_PATTERN)).cast("bigint") + 1
    has_short_entries = size <= n_entries * rules.max_entry_chars
    n_symbol_runs = regexp_count(line, lit(SYMBOL_RUN_PATTERN)).cast("bigint")
    is_symbol_heavy = n_symbol_runs * rules.chars_per_mark_run > size
    failed_rule = (
        when(~has_word, None)
        .when(
            has_short_entries & ((n_entries > 1) | line.rlike(LINK_PATTERN)),
            "navigation",
        )
        .when(
            (size <= rules.max_notice_chars) & line.rlike(NOTICE_PATTERN), "boilerplate"
        )
        .when(~line.rlike(SENTENCE_END_PATTERN) | is_symbol_heavy, "punctuation")
    )
    return struct(
        line.alias("text"),
        size.alias("size"),
        has_word.alias("has_word"),
        failed_rule.alias("failed"),
    )


def _compute_text_stats(parsed: Column, rules: LineRules) -> Column:
    words, lines = parsed["words"], parsed["lines"]
    non_blank_lines = F.filter(lines, lambda line: line["has_word"])["text"]
    removed_lines = F.filter(lines, lambda line: line["failed"].isNotNull())
    remaining_lines = F.filter(lines, lambda line: line["failed"].isNull())

    def count_failures(rule: str) -> Column:
        return F.size(F.filter(lines, lambda line: line["failed"] == rule))

    counts = {
        "n_words": F.size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": parsed["n_symbols"],
        "n_dup_lines": F.size(non_blank_lines)
        - F.size(array_distinct(non_blank_lines)),
        "n_repeat_words": _count_repeated_ngram_words(words, rules.repeat_window),
        "n_navigation_lines": count_failures("navigation"),
        "n_boilerplate_lines": count_failures("boilerplate"),
        "n_punctuation_lines": count_failures("punctuation"),
        "removed_chars": _array_sum(removed_lines["size"]),
        "line_chars": _array_sum(lines["size"]),
    }
    return struct(
        *(count.cast("bigint").alias(name) for name, count in counts.items()),
        array_join(remaining_lines["text"], "\n").alias("clean_text"),
    )


def _with_filter_flags(stats: Column, rules: LineRules) -> Column:
    is_repetitive = (
        100 * stats["n_repeat_words"] > rules.max_repeat_percent * stats["n_words"]
    )
    base_failed = (stats["n_words"] < rules.min_words) | is_repetitive
    exceeds_max_loss = (
        100 * stats["removed_chars"] > rules.max_loss_percent * stats["line_chars"]
    )
    return (
        stats.dropFields("line_chars")
        .withField("base_failed", base_failed)
        .withField("kept", ~base_failed & ~exceeds_max_loss)
    )


def _count_repeated_ngram_words(words: Column, width: int) -> Column:
    """Count the words covered by n-grams of `width` words that occur more than once."""

    def build_ngram(start: Column) -> Column:
        # Avoid `slice`: inside a lambda it copies the whole array on every call.
        text = concat_ws(" ", *(get(words, start + offset) for offset in range(width)))
        return struct(text.alias("text"), start.alias("start"))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            before, after = (
                get(sorted_ngrams, index + offset)["text"] for offset in (-1, 1)
            )
            return (ngram["text"] == before) | (ngram["text"] == after)

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return least(start - get(starts, index - 1), lit(width))

        return _array_sum(transform(starts, count_new_words))

    def count_repeated_words(ngrams: Column) -> Column:
        all_distinct = F.size(array_distinct(ngrams["text"])) == F.size(ngrams)
        duplicate_starts = let(sort_array(ngrams), find_duplicate_starts)
        return when(all_distinct, 0).otherwise(
            let(duplicate_starts, count_covered_words)
        )

    starts = sequence(lit(0), F.size(words) - width)
    return when(
        F.size(words) > width, let(transform(starts, build_ngram), count_repeated_words)
    ).otherwise(0)


def _array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0).cast("bigint"), lambda acc, x: acc + x)
