"""Near-duplicate detection with bottom-k MinHash sketches (Broder, 1997).

1. Sketch each document as its k smallest shingle hashes, and deduplicate identical shingle sets.
2. Generate candidate pairs from an inverted index of sketch values. Similar pairs share enough
   values that each document only needs indexing under its rarest ones (prefix filtering).
3. Filter the candidates by the similarity estimated from each pair's union sketch.
4. Verify the remaining pairs with exact Jaccard similarity on the full texts.

Posting lists longer than `max_list` are hot and are never self-joined. Documents that depend on
them, such as thousands of edits of one text, are flagged `crowded` and re-indexed on their full
shingle sets, which gives an exact bound on every overlap. Each is compared with the hub (most
central document) of each of its lists, and then only with documents in other components that pass
the bound. This loses no matches and avoids pairwise comparisons within a component.
"""

from dataclasses import dataclass
from itertools import accumulate
from math import comb

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_max,
    array_union,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from kerbside.llm.columns import with_struct_fields
from kerbside.llm.components import connected_components
from kerbside.llm.joins import (
    HotKeys,
    materialize_for_join,
    deduplicate_by_doc_id,
    with_group_aggregates,
)
from kerbside.llm.shingles import bottom_k_sketch, jaccard_at_least, shingle_hashes
from kerbside.llm.tables import materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if the Jaccard similarity of their `words`-word shingles reaches `percent`.

    With sketches of `sketch_size` values, the false negative probability is at most `miss_chance`
    for a pair exactly at the threshold, and far lower for more similar pairs. `max_list` only
    affects performance.
    """

    words: int = 5
    percent: int = 80
    sketch_size: int = 64
    miss_chance: float = 1e-9
    max_list: int = 16

    def __post_init__(self):
        if self.min_shared < 1:
            raise ValueError(
                "the sketches are too small for this similarity and miss chance"
            )

    @property
    def min_shared(self) -> int:
        """Minimum number of values in a full union sketch that a candidate pair must share."""
        k, p = self.sketch_size, self.percent / 100
        binomial_pmf = (comb(k, n) * p**n * (1 - p) ** (k - n) for n in range(k))
        return sum(cdf <= self.miss_chance for cdf in accumulate(binomial_pmf))


def group_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and a `kept` flag for each document.

    Each connected component is identified by its smallest id, and only that document is kept.
    Texts are compared in full, regardless of length. Null texts and texts without words never
    match. Rows are deduplicated by id, keeping the greatest text. A row with a null id never
    matches and is kept with a null component. Other columns are ignored, and empty input gives
    empty output.
    """
    docs = deduplicate_by_doc_id(docs.select("doc_id", "text"))
    sketches = _compute_sketches(docs, config)
    roots = _find_component_roots(docs, sketches, config).withColumnRenamed(
        "node", "doc_id"
    )
    return sketches.join(roots, "doc_id", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(root, doc_id) AS component_id",
        "root IS NULL AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `group_near_duplicates` keeps, with all columns unchanged."""
    docs = deduplicate_by_doc_id(docs)
    texts = docs.select("doc_id", "text")
    roots = _find_component_roots(texts, _compute_sketches(texts, config), config)
    duplicate_ids = materialize_for_join(roots.select("node"))
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["node"], "left_anti"
    )


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    sketch = bottom_k_sketch(col("text"), config.words, config.sketch_size)
    return materialize(with_struct_fields(docs, sketch).drop("text"), "sketches")


def _find_component_roots(
    docs: DataFrame, sketches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return (node, root) for every document that is not the root of its component."""
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    duplicates = _find_identical_shingle_sets(valid_sketches)
    distinct = valid_sketches.join(
        materialize_for_join(duplicates.select("doc_id")), "doc_id", "left_anti"
    )
    candidate_docs = _find_candidate_docs(docs, distinct, config)
    hot_postings = _build_hot_posting_lists(candidate_docs.filter("crowded"), config)

    initial_pairs = _short_list_pairs(candidate_docs).union(
        _hub_pairs(hot_postings, config)
    )
    components = connected_components(
        _verify_pairs(initial_pairs, candidate_docs, config)
    )
    cross_edges = _verify_pairs(
        _pairs_across_groups(hot_postings, components, config), candidate_docs, config
    )
    return connected_components(components.union(cross_edges).union(duplicates))


def _find_identical_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return (doc_id, first), mapping duplicates to the smallest id with the same shingle set."""
    aggs = F.min("doc_id").alias("first"), count("*").alias("n")
    duplicates = with_group_aggregates(
        sketches, "digest", "doc_id", *aggs, having=col("n") > 1
    )
    return materialize(
        duplicates.filter("doc_id > first").select("doc_id", "first"), "equal-sets"
    )


def _filter_shared_postings(postings: DataFrame) -> DataFrame:
    """Keep (doc_id, value) rows whose value occurs in multiple documents, and add `list_size`."""
    size = count("*").alias("list_size")
    return with_group_aggregates(
        postings, "value", "doc_id", size, having=col("list_size") > 1
    )


def _find_candidate_docs(
    docs: DataFrame, sketches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return documents that share enough sketch values to have a match, with sketch and text.

    Prefix filtering: sketches that share n values still overlap after each drops its n - 1 most
    frequent. `short_lists` holds the prefix values with short posting lists, and `crowded` is true
    if any prefix value has a hot posting list.
    """
    min_shared = least(lit(config.min_shared), _min_overlap(col("n_shingles"), config))
    postings = sketches.select(
        "doc_id", min_shared.alias("needed"), explode("sketch").alias("value")
    )
    prefixes = (
        _filter_shared_postings(postings)
        .groupBy("doc_id", "needed")
        .agg(expr("sort_array(collect_list(struct(list_size, value))) AS shared"))
        .filter("size(shared) >= needed")
        .selectExpr(
            "doc_id", "slice(shared, 1, int(size(shared) - needed + 1)) AS lists"
        )
    )
    short_lists = F.filter(
        "lists", lambda entry: entry["list_size"] <= config.max_list
    )["value"]
    has_hot_list = array_max("lists.list_size") > config.max_list
    candidate_docs = prefixes.select(
        "doc_id", short_lists.alias("short_lists"), has_hot_list.alias("crowded")
    )
    candidate_docs = materialize(candidate_docs, "listed")
    ids = materialize_for_join(candidate_docs.select("doc_id"))
    for lookup in (sketches.drop("digest"), docs):
        candidate_docs = candidate_docs.join(
            lookup.join(ids, "doc_id", "left_semi"), "doc_id"
        )
    return materialize(candidate_docs, "suspects")


def _short_list_pairs(candidate_docs: DataFrame) -> DataFrame:
    """Self-join the short posting lists, producing fewer than `max_list` pairs per posting.

    Pairs of two `crowded` documents are skipped because the hot posting lists cover them.
    """
    postings = candidate_docs.select(
        "doc_id", "crowded", explode("short_lists").alias("value")
    )
    condition = expr(
        "a.value = b.value AND a.doc_id < b.doc_id AND NOT (a.crowded AND b.crowded)"
    )
    return (
        postings.alias("a")
        .join(postings.alias("b"), condition)
        .select("a.doc_id", "b.doc_id")
    )


def _build_hot_posting_lists(
    hot_docs: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Index full shingle sets as (value, entry, hub); both structs are (doc_id, size, remaining).

    Each set is ordered rarest shingle first. If a value is the first that two sets share, their
    overlap is at most the smaller `remaining` count at that value. Postings that cannot meet the
    threshold even against the smallest set in their list are pruned.
    """
    hashes = explode(shingle_hashes(col("text"), config.words))
    postings = hot_docs.select(
        "doc_id", col("n_shingles").alias("size"), hashes.alias("value")
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(desc("list_size"), "value")
    prefixes = (
        _filter_shared_postings(postings)
        .withColumn("remaining", row_number().over(frequency_window).cast("bigint"))
        .filter(col("remaining") >= _min_overlap(col("size"), config))
        .select("value", struct("doc_id", "size", "remaining").alias("entry"))
    )
    hub = expr(
        "max_by(entry, struct(entry.remaining / entry.size, entry.doc_id)) AS hub"
    )
    min_size = F.min("entry.size").alias("smallest")
    hot_postings = with_group_aggregates(
        materialize(prefixes, "crowd-entries"), "value", "entry", hub, min_size
    )
    may_match = _meets_jaccard_threshold(
        col("entry.remaining"), expr("entry.size + smallest"), config
    )
    return materialize(hot_postings.filter(may_match).drop("smallest"), "crowd-lists")


def _hub_pairs(hot_postings: DataFrame, config: SimilarityConfig) -> DataFrame:
    return hot_postings.filter(_may_meet_threshold("entry", "hub", config)).select(
        "entry.doc_id", "hub.doc_id"
    )


def _pairs_across_groups(
    hot_postings: DataFrame, components: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return cross-component pairs from each hot posting list, pruning whole components first."""
    postings = hot_postings.join(
        components, expr("entry.doc_id = node"), "left"
    ).selectExpr("value", "entry", "coalesce(root, entry.doc_id) AS root")
    other_postings = postings.toDF("value", "other", "other_root")
    best_case = expr(
        "struct(min(other.size) AS size, max(other.remaining) AS remaining) AS best"
    )
    component_bounds = other_postings.groupBy("value", "other_root").agg(best_case)
    hot_values = HotKeys(hot_postings.select("value"))
    hot_roots = HotKeys(components.select("root"))
    candidates = hot_values.join(postings, component_bounds, ["value"], "entry").filter(
        (col("root") > col("other_root")) & _may_meet_threshold("entry", "best", config)
    )
    return (
        hot_roots.join(other_postings, candidates, ["other_root", "value"], "other")
        .filter(_may_meet_threshold("entry", "other", config))
        .select("entry.doc_id", "other.doc_id")
    )


def _verify_pairs(
    pairs: DataFrame, candidate_docs: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Filter pairs by estimated and then exact Jaccard similarity.

    Texts are only joined to pairs that pass the estimate.
    """
    ordered_pairs = pairs.toDF("x", "y").selectExpr(
        "least(x, y) AS a", "greatest(x, y) AS b"
    )
    candidate_pairs = materialize(
        ordered_pairs.filter("a < b").distinct(), "candidates"
    )
    hot_doc_ids = HotKeys(candidate_pairs.selectExpr("explode(array(a, b)) AS doc_id"))

    def join_both_sides(pairs: DataFrame, column: str) -> DataFrame:
        for side, other_side in (("a", "b"), ("b", "a")):
            lookup = candidate_docs.select("doc_id", column).toDF(
                side, f"{column}_{side}"
            )
            pairs = hot_doc_ids.join(pairs, lookup, [side], other_side)
        return pairs

    union = F.slice(
        sort_array(array_union("sketch_a", "sketch_b")), 1, config.sketch_size
    )
    n_shared = F.size(array_intersect(union, array_intersect("sketch_a", "sketch_b")))
    # A union sketch with fewer than `sketch_size` values is the exact union.
    exact_min = _min_overlap(F.size(union), config)
    min_shared = when(F.size(union) < config.sketch_size, exact_min).otherwise(
        config.min_shared
    )
    likely_pairs = join_both_sides(candidate_pairs, "sketch").filter(
        n_shared >= min_shared
    )
    is_match = jaccard_at_least(
        col("text_a"), col("text_b"), config.words, config.percent
    )
    return (
        join_both_sides(likely_pairs.select("a", "b"), "text")
        .filter(is_match)
        .select("a", "b")
    )


def _min_overlap(size: Column, config: SimilarityConfig) -> Column:
    """Return the minimum overlap a set of this size needs to meet the Jaccard threshold."""
    return ceil(size * config.percent / 100)


def _meets_jaccard_threshold(
    overlap: Column, total_size: Column, config: SimilarityConfig
) -> Column:
    return 100 * overlap >= config.percent * (total_size - overlap)


def _may_meet_threshold(left: str, right: str, config: SimilarityConfig) -> Column:
    max_overlap = least(f"{left}.remaining", f"{right}.remaining")
    return _meets_jaccard_threshold(
        max_overlap, col(f"{left}.size") + col(f"{right}.size"), config
    )
