"""Derive weak token labels from document labels to train a tagger without span annotations."""

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    avg,
    col,
    count_distinct,
    exists,
    explode,
    expr,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    split,
    substring,
    transform,
    when,
)

from kerbside.llm.joins import materialize_for_join
from kerbside.runtime import checkpoint_dataframe, collect_bounded

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
MAX_TOXIC_WORDS = 100_000
WINDOW_WORDS = 12

# Prefix lengths: words sharing a stem look alike, and words in a family may be forms of one word.
_STEM_LETTERS, _FAMILY_LETTERS = 4, 5
# Assumed probability that a toxic word makes its document toxic.
_TOXIC_EFFECT = 0.9
_SEARCH_PASSES = 2


def extract_words(text: Column) -> Column:
    return transform(
        regexp_extract_all(text, lit(WORD_PATTERN), 0), lambda word: lower(word)
    )


def find_toxic_words(sample_df: DataFrame) -> set[str]:
    """Find the words that predict the toxic label in a sample of (doc_id, label, words).

    A word is selected if it, or its family as a whole, is more strongly associated with toxic
    documents than any word should be by chance. Words sharing a stem with such a word need only a
    third of the evidence. A second pass excludes the toxic documents already matched, so fewer
    occurrences are needed to reach the threshold.
    """
    toxic_words: set[str] = set()
    for _ in range(_SEARCH_PASSES):
        has_toxic_word = exists("words", lambda word: word.isin(sorted(toxic_words)))
        toxic_words |= _find_discriminative_words(
            sample_df.filter((col("label") == 0) | ~has_toxic_word)
        )
    return toxic_words


def tag_windows(sample_df: DataFrame, toxic_words: set[str]) -> DataFrame:
    """Split (doc_id, label, words) into windows of (words, tags, kind), tagging toxic words as 1.

    Words are only tagged in toxic documents. Windows of those documents with no tagged word are
    dropped, since they may contain undetected toxic words. `kind` is `toxic`, `clean`, or
    `lookalike` for a clean window in which a word shares its stem with a toxic word.
    """
    lexicon = sorted(toxic_words)
    stems = sorted({word[:_STEM_LETTERS] for word in toxic_words})
    window_pattern = lit(f"[^ ]+(?: [^ ]+){{0,{WINDOW_WORDS - 1}}}")
    window_texts = regexp_extract_all(array_join("words", " "), window_pattern, 0)
    windows = transform(window_texts, lambda text: split(text, " "))
    tags = transform(
        "words", lambda word: word.isin(lexicon).cast("int") * col("label")
    )
    has_toxic_stem = exists("words", lambda word: _stem(word).isin(stems))
    kind = (
        when(col("label") == 1, "toxic")
        .when(has_toxic_stem, "lookalike")
        .otherwise("clean")
    )
    return (
        sample_df.select("label", explode(windows).alias("words"))
        .select("words", tags.alias("tags"), kind.alias("kind"))
        .filter("kind != 'toxic' OR array_contains(tags, 1)")
    )


def _stem(word: Column) -> Column:
    return substring(word, 1, _STEM_LETTERS)


def _find_discriminative_words(sample_df: DataFrame) -> set[str]:
    counts_df = checkpoint_dataframe(
        sample_df.select("label", explode(array_distinct("words")).alias("word"))
        .groupBy("word")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - col("label")).alias("clean"))
    )
    totals_df = counts_df.selectExpr("sum(toxic)", "sum(clean)", "count(*)")
    toxic_total, clean_total, vocab_size = totals_df.first()
    if not toxic_total or not clean_total:
        return set()
    # Rate at which a benign word's documents are toxic: the higher of the common- and rare-word rates.
    base_rate = max(
        sample_df.agg(avg("label")).first()[0],
        toxic_total / (toxic_total + clean_total),
    )
    toxic_rate = base_rate + _TOXIC_EFFECT * (1 - base_rate)

    def log_likelihood_ratio(toxic_count: Column) -> Column:
        return toxic_count * log(toxic_rate / base_rate) + col("clean") * log(
            (1 - toxic_rate) / (1 - base_rate)
        )

    # At most one benign word in exp(e) reaches a log-likelihood ratio of e by chance.
    threshold = log(1 + vocab_size)
    candidates_df = counts_df.filter(
        (log_likelihood_ratio(col("toxic")) > 0) & (col("toxic") > 1)
    ).select("word")
    copies_df = materialize_for_join(
        _max_context_doc_counts(
            sample_df.filter("label = 1"), materialize_for_join(candidates_df)
        )
    )
    deduped_count_sql = (
        "coalesce(if(2 * copies > toxic + 1, 0, toxic - copies + 1), toxic)"
    )
    scored_df = counts_df.join(copies_df, "word", "left").select(
        "word",
        _stem(col("word")).alias("stem"),
        expr(
            f"if(len(word) > {_FAMILY_LETTERS}, left(word, {_FAMILY_LETTERS}), NULL) AS family"
        ),
        (log_likelihood_ratio(expr(deduped_count_sql)) / threshold).alias("evidence"),
    )
    stems_df = scored_df.filter("evidence >= 1").select("stem")
    families_df = (
        scored_df.groupBy("family")
        .agg(F.sum("evidence").alias("total"))
        .filter("total >= 1")
    )
    stem_matches_df = scored_df.filter("evidence >= 1 / 3").join(
        stems_df, "stem", "left_semi"
    )
    family_matches_df = scored_df.filter("evidence > 0").join(
        families_df, "family", "left_semi"
    )
    words_df = stem_matches_df.select("word").union(family_matches_df.select("word"))
    return {row.word for row in collect_bounded(words_df, MAX_TOXIC_WORDS)}


def _max_context_doc_counts(docs_df: DataFrame, words_df: DataFrame) -> DataFrame:
    """Return, per word, the maximum number of documents in which it has the same two neighbours.

    Such documents are likely duplicates, whose rare words would otherwise all appear toxic.
    """
    context_hash = expr(
        "xxhash64(get(words, place - 1), get(words, place + 1)) AS neighbours"
    )
    return (
        docs_df.select("doc_id", "words", posexplode("words").alias("place", "word"))
        .select("doc_id", "word", context_hash)
        .join(words_df, "word", "left_semi")
        .groupBy("word", "neighbours")
        .agg(count_distinct("doc_id").alias("n_docs"))
        .groupBy("word")
        .agg(F.max("n_docs").alias("copies"))
    )
