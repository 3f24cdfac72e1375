"""Stratified splits and folds of exact sizes, without sorting or shuffling the table.

Within each class, rows are ranked by a seeded hash of their key, and each subset is a contiguous
range of that ranking. Only the boundary hashes between subsets are computed. Each row is then
assigned by comparing its hash with those constants, which needs no shuffle and is deterministic
regardless of row order, partitioning or recomputation.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    lit,
    posexplode,
    row_number,
    shiftright,
    when,
)

from kerbside.domain import SEED, Task
from kerbside.functions.draws import random_bits
from kerbside.functions.literals import nested_literal, lookup

FOLDS = 5
TEST_FRACTION = 0.2
VALIDATION_FRACTION = 0.1
IS_TRAIN = "split = 'train'"
IS_TEST = "split = 'test'"

# Each histogram pass narrows the search by this many bits of the hash, until a bucket is small
# enough for one task to sort. Two passes are enough for a class of 4 * 10**12 rows.
BITS_PER_PASS = 10
MAX_SORTED_ROWS = 1 << 22

ClassCounts = Mapping[int, int]
PartSizes = Callable[[ClassCounts], dict[int, list[int]]]


class SplitSpec(NamedTuple):
    """Specification for splitting rows into subsets. Specs with different tags are independent.

    `sizes` returns the subset sizes per class; `columns` maps a subset index to output columns.
    """

    tag: str
    sizes: PartSizes
    columns: Callable[[Column], dict[str, Column]]


def make_train_test_spec(test_fraction: float = TEST_FRACTION) -> SplitSpec:
    """Build a spec that sets `split` to 'test' for exactly ceil(test_fraction * n) rows, else 'train'.

    Applying it raises ValueError if a class has only one row and so cannot be stratified.
    """

    def compute_sizes(counts: ClassCounts) -> dict[int, list[int]]:
        singleton_classes = [label for label, count in counts.items() if count == 1]
        if singleton_classes:
            raise ValueError(
                f"cannot stratify: class {singleton_classes[0]} has only one row"
            )
        return compute_holdout_sizes(counts, test_fraction)

    return SplitSpec(
        "split",
        compute_sizes,
        lambda subset_idx: {"split": when(subset_idx == 0, "test").otherwise("train")},
    )


def make_validation_spec(fraction: float = VALIDATION_FRACTION) -> SplitSpec:
    """Build a spec that sets `role` to 'validation' for exactly ceil(fraction * n) rows, else 'fit'."""
    return SplitSpec(
        "validation",
        lambda counts: compute_holdout_sizes(counts, fraction),
        lambda subset_idx: {"role": _role_column(subset_idx)},
    )


def make_fold_spec(n_folds: int = FOLDS, tag: str = "folds") -> SplitSpec:
    """Build a spec that assigns `fold`, with sizes differing by at most one, overall and per class.

    Nested folds need their own `tag` to be independent of the outer folds.
    """
    return SplitSpec(
        tag,
        lambda counts: compute_fold_sizes(counts, n_folds),
        lambda subset_idx: {"fold": subset_idx},
    )


def make_fold_validation_spec(
    n_folds: int = FOLDS, fraction: float = VALIDATION_FRACTION
) -> SplitSpec:
    """Combine the `fold` of `make_fold_spec` with a per-fold `role` as in `make_validation_spec`.

    Any selection of folds then includes its own validation rows, without another table scan.
    """

    def compute_sizes(counts: ClassCounts) -> dict[int, list[int]]:
        fold_sizes = compute_fold_sizes(counts, n_folds)
        role_sizes_by_fold = [
            compute_holdout_sizes(
                {label: sizes[fold] for label, sizes in fold_sizes.items()}, fraction
            )
            for fold in range(n_folds)
        ]
        return {
            label: [
                size for role_sizes in role_sizes_by_fold for size in role_sizes[label]
            ]
            for label in counts
        }

    return SplitSpec(
        "folds",
        compute_sizes,
        lambda subset_idx: {
            "fold": (subset_idx / 2).cast("int"),
            "role": _role_column(subset_idx % 2),
        },
    )


def build_split_columns(
    df: DataFrame, task: Task, specs: Sequence[SplitSpec], seed: int = SEED
) -> list[dict[str, Column]]:
    """Build each spec's output columns for the usable rows. All specs share the same table scans."""
    hash_exprs = [random_bits(task.key, spec.tag, seed) for spec in specs]
    indexed_hashes = posexplode(array(*hash_exprs)).alias("deal", "hash")
    hashes_df = task.usable(df).select(col(task.label).alias("label"), indexed_hashes)
    histogram = _compute_prefix_histogram(hashes_df, 64 - BITS_PER_PASS)
    counts = histogram[histogram["deal"] == 0].groupby("label")["count"].sum().to_dict()
    boundary_ranks = {
        (spec_idx, label, subset_idx): _HashRank(
            spec_idx, label, None, rank, counts[label]
        )
        for spec_idx, spec in enumerate(specs)
        for label, sizes in spec.sizes(counts).items()
        for subset_idx, rank in enumerate(accumulate(sizes[:-1]))
    }
    boundary_hashes = _find_hashes_at_ranks(
        hashes_df,
        {key: target for key, target in boundary_ranks.items() if target.rank},
        histogram,
    )

    def build_subset_index(spec_idx: int) -> Column:
        # A class's boundary is null if all subsets up to that boundary are empty for the class.
        subset_indices = sorted(
            {
                subset_idx
                for boundary_spec_idx, _, subset_idx in boundary_ranks
                if boundary_spec_idx == spec_idx
            }
        )
        bounds_by_class = {
            label: [
                boundary_hashes.get((spec_idx, label, subset_idx))
                for subset_idx in subset_indices
            ]
            for label in counts
        }
        upper_bounds = lookup(
            col(task.label), bounds_by_class, "bigint", "array<bigint>"
        )
        return sum(
            (
                when(hash_exprs[spec_idx] <= upper_bounds[i], 0).otherwise(1)
                for i in subset_indices
            ),
            lit(0),
        )

    return [
        spec.columns(build_subset_index(spec_idx))
        for spec_idx, spec in enumerate(specs)
    ]


def apply_split_spec(
    df: DataFrame, task: Task, spec: SplitSpec, seed: int = SEED
) -> DataFrame:
    """Return the usable rows with the output columns of `spec` added."""
    return task.usable(df).withColumns(*build_split_columns(df, task, [spec], seed))


def stratified_split(
    df: DataFrame, task: Task, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Return the usable rows with a `split` column; see `make_train_test_spec`."""
    return apply_split_spec(df, task, make_train_test_spec(test_fraction), seed)


def stratified_folds(
    df: DataFrame,
    task: Task,
    n_folds: int = FOLDS,
    seed: int = SEED,
    tag: str = "folds",
) -> DataFrame:
    """Return the usable rows with a `fold` column; see `make_fold_spec`."""
    return apply_split_spec(df, task, make_fold_spec(n_folds, tag), seed)


def build_validation_role_column(
    train_df: DataFrame,
    task: Task,
    fraction: float = VALIDATION_FRACTION,
    seed: int = SEED,
) -> Column:
    """Build the `role` column for the usable training rows; see `make_validation_spec`."""
    return build_split_columns(train_df, task, [make_validation_spec(fraction)], seed)[
        0
    ]["role"]


def compute_holdout_sizes(counts: ClassCounts, fraction: float) -> dict[int, list[int]]:
    """Return the hold-out and remaining row counts per class.

    Rounds by the largest remainder method, breaking ties by the lowest class label.
    """
    if not 0 < fraction < 1:
        raise ValueError(
            f"the fraction to hold out must lie between 0 and 1, not {fraction}"
        )
    total = sum(counts.values())
    if not total:
        return {label: [0, 0] for label in counts}
    n_holdout = math.ceil(Fraction(str(fraction)) * total)
    holdout_counts = {
        label: n_holdout * count // total for label, count in counts.items()
    }
    labels_by_remainder = sorted(
        counts, key=lambda label: (-(n_holdout * counts[label] % total), label)
    )
    for label in labels_by_remainder[: n_holdout - sum(holdout_counts.values())]:
        holdout_counts[label] += 1
    return {
        label: [holdout_counts[label], count - holdout_counts[label]]
        for label, count in counts.items()
    }


def compute_fold_sizes(counts: ClassCounts, n_folds: int) -> dict[int, list[int]]:
    """Return fold sizes per class. Remainders are assigned round-robin, continuing across classes."""
    if n_folds < 2:
        raise ValueError(f"at least two folds are needed, not {n_folds}")
    sizes, n_assigned = {}, 0
    for label, count in sorted(counts.items()):
        base_size, remainder = divmod(count, n_folds)
        sizes[label] = [
            base_size + ((fold - n_assigned) % n_folds < remainder)
            for fold in range(n_folds)
        ]
        n_assigned += count
    return sizes


class _HashRank(NamedTuple):
    """A row's `rank` among the `size` rows of a class whose hashes start with `prefix`.

    `deal` is the index of the split spec that the hashes belong to.
    """

    deal: int
    label: int
    prefix: int | None
    rank: int
    size: int


def _role_column(subset_idx: Column) -> Column:
    return when(subset_idx == 0, "validation").otherwise("fit")


def _find_hashes_at_ranks(
    hashes_df: DataFrame, targets: dict, histogram: pd.DataFrame
) -> dict:
    """Find the hash at each target rank by refining prefix histograms and sorting the final buckets."""
    if not targets:
        return {}
    shift = 64 - BITS_PER_PASS
    while True:
        targets = {
            key: _refine_hash_rank(target, histogram) for key, target in targets.items()
        }
        prefix = shiftright("hash", shift)
        candidates_df = hashes_df.where(
            prefix.isin({target.prefix for target in targets.values()})
        )
        if max(target.size for target in targets.values()) <= MAX_SORTED_ROWS:
            break
        if shift < BITS_PER_PASS:
            raise ValueError("cannot stratify: the key is not unique")
        shift -= BITS_PER_PASS
        histogram = _compute_prefix_histogram(candidates_df, shift)

    target_positions = nested_literal(
        [target[:4] for target in targets.values()], "array<array<bigint>>"
    )
    rank = row_number().over(
        Window.partitionBy("deal", "label", prefix).orderBy("hash")
    )
    ranked_df = candidates_df.select(
        array("deal", "label", prefix, rank).alias("place"), "hash"
    )
    matched_rows = ranked_df.where(
        array_contains(target_positions, col("place"))
    ).collect()
    hash_by_position = {tuple(row.place): row.hash for row in matched_rows}
    return {key: hash_by_position[target[:4]] for key, target in targets.items()}


def _compute_prefix_histogram(hashes_df: DataFrame, shift: int) -> pd.DataFrame:
    """Count rows per spec, class and hash prefix; each searched range has 2**BITS_PER_PASS prefixes."""
    counts_df = hashes_df.groupBy(
        "deal", "label", shiftright("hash", shift).alias("prefix")
    ).count()
    return counts_df.toArrow().to_pandas().sort_values("prefix")


def _refine_hash_rank(target: _HashRank, histogram: pd.DataFrame) -> _HashRank:
    """Return the target row's bucket and rank under the histogram's longer prefixes."""
    buckets = histogram[
        (histogram["deal"] == target.deal) & (histogram["label"] == target.label)
    ]
    prefixes = buckets["prefix"].to_numpy()
    sizes = buckets["count"].to_numpy()
    if target.prefix is not None:
        sizes = sizes * (prefixes >> BITS_PER_PASS == target.prefix)
    bucket_idx = sizes.cumsum().searchsorted(target.rank)
    rank = target.rank - int(sizes[:bucket_idx].sum())
    return _HashRank(
        target.deal,
        target.label,
        int(prefixes[bucket_idx]),
        rank,
        int(sizes[bucket_idx]),
    )
