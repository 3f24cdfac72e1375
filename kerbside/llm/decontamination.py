"""Benchmark contamination detection using spaced seeds (Ma, Tromp and Li, 2002).

A seed is the hash of the words at a mask's `#` positions, so it tolerates substitutions at `.`
positions. Corpus seeds are joined to benchmark seeds, and the words around each hit are then
compared. Words are lowercased runs of letters and digits. No Python runs on the executors.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    bit_or,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    get,
    least,
    lit,
    lower,
    min_by,
    regexp_extract_all,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zip_with,
)

from kerbside.llm.joins import materialize_for_join

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Maximum number of 64-bit blocks in the benchmark's Bloom filter, regardless of benchmark size.
BLOOM_FILTER_BLOCKS = 1 << 21
_BITS_PER_SEED = 3


def _mask_positions(mask: str) -> list[int]:
    return [position for position, char in enumerate(mask) if char == "#"]


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as `window` consecutive words with at most `substitutions` mismatches.

    For every possible set of mismatches, some mask placement must avoid them all, so that no
    overlap is missed. A benchmark item shorter than the window must match exactly and in full.
    Items shorter than the shortest mask are not evidence of leakage and never match.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("###.###", "###..#.##")

    def __post_init__(self):
        placements = [
            {start + offset for offset in _mask_positions(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(f"the masks would miss substitutions at {mismatches}")

    @property
    def margin(self) -> int:
        """The maximum number of words a window can extend beyond a seed it contains."""
        return self.window - min(map(len, self.masks))


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Add benchmark overlap columns for each `text`, replacing any with the same names.

    Adds `contaminated`, `n_overlaps` and, for the longest overlap, `overlap_words` (0 if none),
    `overlap_start` (zero-based word index) and `item_id`. Ties are broken by earliest start, then
    lowest item ID. Every row is kept and evaluated on its own full text, even if its ID is null or
    duplicated. Null and empty texts are never flagged, and an empty benchmark flags nothing.
    Benchmark rows are deduplicated.
    """
    sort_key = struct(-col("n_words"), "doc_start", "item_id")
    longest = min_by(struct("n_words", "doc_start", "item_id"), sort_key)
    overlaps_by_doc = _compute_overlaps(docs, benchmark, rule).groupBy("key")
    summary_df = materialize_for_join(
        overlaps_by_doc.agg(count("*").alias("n"), longest.alias("longest"))
    )
    joined_df = _with_row_key(docs).join(summary_df, "key", "left")
    overlap_cols = {
        "contaminated": col("n").isNotNull(),
        "n_overlaps": coalesce("n", lit(0)),
        "overlap_words": coalesce("longest.n_words", lit(0)),
        "overlap_start": col("longest.doc_start"),
        "item_id": col("longest.item_id"),
    }
    passthrough_cols = [
        col("doc")[name].alias(name) for name in docs.drop(*overlap_cols).columns
    ]
    return joined_df.select(
        *passthrough_cols, *(expr.alias(name) for name, expr in overlap_cols.items())
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows that `flag_contamination` would flag, leaving all columns unchanged."""
    contaminated_keys_df = materialize_for_join(
        _compute_overlaps(docs, benchmark, rule).select("key").distinct()
    )
    return (
        _with_row_key(docs)
        .join(contaminated_keys_df, "key", "left_anti")
        .select("doc.*")
    )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Find every alignment of a document and a benchmark item with a window that matches `rule`.

    Returns `doc_id`, `item_id`, `doc_start`, `item_start` (zero-based word indices) and `n_words`.
    Each span extends from the first matching window to the last.
    """
    overlaps_df = _compute_overlaps(docs, benchmark, rule)
    return overlaps_df.select(
        "key.doc_id", "item_id", "doc_start", "item_start", "n_words"
    )


def _row_key() -> Column:
    """Build a join key that distinguishes rows with null or duplicate IDs if their texts differ."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def _with_row_key(docs: DataFrame) -> DataFrame:
    return docs.select(struct("*").alias("doc"), _row_key().alias("key"))


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    item_seeds_df = _extract_seeds(
        benchmark.select("item_id", "text").distinct(), col("item_id"), rule
    )
    item_seeds_df = item_seeds_df.toDF(
        "item_id", "item_words", "item_place", "seed", "item_context"
    )
    hits_df = _bloom_filter_seeds(
        _extract_seeds(docs, _row_key(), rule), item_seeds_df
    ).join(item_seeds_df, "seed")

    width = least("item_words", lit(rule.window))
    max_mismatches = when(width == rule.window, rule.substitutions).otherwise(0)

    def score_mismatch(doc_word: Column, item_word: Column) -> Column:
        is_padding = (doc_word == "") | (item_word == "")
        return when(is_padding, rule.window).otherwise(
            (doc_word != item_word).cast("int")
        )

    def is_matching_window(lookback: Column) -> Column:
        costs = zip_with(
            F.slice("context", rule.margin - lookback + 1, width),
            F.slice("item_context", rule.margin - lookback + 1, width),
            score_mismatch,
        )
        return aggregate(costs, lit(0), lambda acc, x: acc + x) <= max_mismatches

    windows_df = hits_df.select(
        "key",
        "item_id",
        "place",
        (col("place") - col("item_place")).alias("shift"),
        width.alias("width"),
        explode(F.filter(sequence(lit(0), lit(rule.margin)), is_matching_window)).alias(
            "back"
        ),
    )
    return windows_df.groupBy("key", "item_id", "shift").agg(
        F.expr("min(place - back) AS doc_start"),
        F.expr("min(place - back) - shift AS item_start"),
        F.expr("max(place - back + width) - min(place - back) AS n_words"),
    )


def _extract_seeds(df: DataFrame, key: Column, rule: OverlapRule) -> DataFrame:
    """Return (key, n_words, place, seed, context) for each mask and word position in each `text`.

    The context covers every window containing the seed, padded with "" past the ends of the text.
    """
    padding = array_repeat(lit(""), rule.margin)
    words = concat(
        padding, regexp_extract_all(lower("text"), lit(WORD_PATTERN), 0), padding
    )
    n_words = size("words") - 2 * rule.margin
    last_position = n_words - (rule.window - rule.margin)
    positions = explode(when(last_position >= 0, sequence(lit(0), last_position)))

    def compute_seed(mask: str) -> Column:
        seed_words = (
            get("words", col("place") + (rule.margin + offset))
            for offset in _mask_positions(mask)
        )
        return xxhash64(lit(rule.masks.index(mask)), *seed_words)

    return (
        df.select(key.alias("key"), words.alias("words"))
        .select("*", positions.alias("place"))
        .select("*", explode(array(*map(compute_seed, rule.masks))).alias("seed"))
        .select(
            "key",
            n_words.alias("n_words"),
            "place",
            "seed",
            F.slice("words", col("place") + 1, rule.margin + rule.window).alias(
                "context"
            ),
        )
    )


def _bloom_filter_seeds(doc_seeds_df: DataFrame, item_seeds_df: DataFrame) -> DataFrame:
    """Prefilter document seeds with a blocked Bloom filter of item seeds to reduce the shuffle."""
    block = col("seed").bitwiseAND(BLOOM_FILTER_BLOCKS - 1)
    bit_exprs = (
        f"shiftleft(1L, int(seed >> {58 - 6 * n} & 63))" for n in range(_BITS_PER_SEED)
    )
    bitmask = F.expr(" | ".join(bit_exprs))
    blocks_df = item_seeds_df.groupBy(block.alias("block")).agg(
        bit_or(bitmask).alias("bits")
    )
    might_contain = (block == col("block")) & (
        col("bits").bitwiseAND(bitmask) == bitmask
    )
    return doc_seeds_df.join(broadcast(blocks_df), might_contain, "left_semi")
