import random
import re
from collections import Counter

from kerbside.llm import queries
from kerbside.llm.line_rules import LineRules, clean_lines
from kerbside.llm.tables import read_table
from tests.llm.made_up_corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
# Maps each synthetic line to the rule it violates, or None if it passes.
LINE_RULE_CASES = {
    "Home | Products | About us | Contact": "navigation",
    "Shop > Garden > Tools": "navigation",
    "  Read more…": "navigation",
    "© 2031 Nobody Ltd. All Rights Reserved.": "boilerplate",
    "This site uses cookies.": "boilerplate",
    "cheap best fast deals now": "punctuation",
    "BUY!! THIS!! NOW!!": "punctuation",
    "win$$$ big.### today%%% yes.": "punctuation",
    "Home is where the long road ends.": None,
    "She said: “It costs $5 & is worth every single cent of that, believe me.”": None,
    "It ended. Write to someone@example.org": None,
    "今日は晴れです。": None,
    " \r": None,
}


def reference_base_metrics(text: str | None) -> tuple:
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    lines = [line for line in (text or "").split("\n") if word_pattern.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for j in range(5)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_base_metrics_match_reference_on_random_and_edge_case_rows(spark):
    rng, fragments = random.Random(0), [
        "a ",
        "a ",
        "b ",
        "b\n",
        "\n",
        "#",
        "😀\t",
        "\r\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(300)]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts)]
    cleaned_df = clean_lines(with_conflicting_columns(documents(spark, rows)))
    expected = Counter(
        (doc_id, "theirs", *reference_base_metrics(text)) for doc_id, text in rows
    )
    assert (
        Counter(
            map(
                tuple,
                cleaned_df.select("doc_id", "score", *BASE_METRIC_COLUMNS).collect(),
            )
        )
        == expected
    )
    assert cleaned_df.filter("kept AND base_failed").isEmpty()


def test_each_rule_removes_only_matching_lines(spark):
    rules = ("navigation", "boilerplate", "punctuation")
    docs = documents(spark, enumerate([*LINE_RULE_CASES, "\n".join(LINE_RULE_CASES)]))
    *single_line_rows, combined_row = sorted(clean_lines(docs).collect())
    failed_rules = [
        next((rule for rule in rules if row[f"n_{rule}_lines"]), None)
        for row in single_line_rows
    ]
    assert failed_rules == list(LINE_RULE_CASES.values())
    assert combined_row.clean_text == "\n".join(
        line for line, rule in LINE_RULE_CASES.items() if rule is None
    )
    assert combined_row.removed_chars == sum(
        len(line) for line, rule in LINE_RULE_CASES.items() if rule
    )


def test_rejects_document_only_above_max_loss_percent(spark):
    valid_text = generate_text(1, 25)[:119] + "."
    docs = documents(
        spark, [(size, f"{valid_text}\n{'x' * size}") for size in (80, 81)]
    )
    assert sorted(clean_lines(docs).select("doc_id", "kept").collect()) == [
        (80, True),
        (81, False),
    ]
    assert clean_lines(docs, LineRules(max_loss_percent=50)).filter("kept").count() == 2
