"""Permutation importance for any model: accuracy lost by shuffling a feature (Breiman, 2001)."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, posexplode, when, xxhash64

from kerbside.domain import SEED, Task
from kerbside.functions.draws import random_uniform
from kerbside.functions.numbers import as_doubles
from kerbside.models.selection import Models, classify
from kerbside.operators.rows import count_rows, spread, sum_counts
from kerbside.runtime import checkpoint_dataframe, collect_bounded, ship_package

# Maximum total number of distinct values across all features. Exceeding it raises an error.
MAX_VALUES = 1 << 20
DONORS_PER_ROW = 16

_BASELINE = -1
_CELLS_PER_BATCH = 1024


def permutation_importances(
    df: DataFrame, task: Task, models: Models, seed: int = SEED
) -> DataFrame:
    """Return n_rows, accuracy, expected shuffled_accuracy and importance per model and feature.

    Rows are not actually permuted. Identical rows are grouped, and each group's count is split
    across the feature's values by their marginal frequency, which gives the exact expectation. If
    that needs more than `DONORS_PER_ROW` values per row, that many evenly spaced quantiles are
    sampled instead. The standard error is therefore at most 1 / (8 * sqrt(n_rows)).
    """
    ship_package(df.sparkSession)
    group_cols = [*task.features, task.label]
    counts_df = checkpoint_dataframe(count_rows(task.usable(df), group_cols))
    exploded_values = posexplode(array(as_doubles(task.features))).alias(
        "feature_no", "value"
    )
    marginals_df = sum_counts(
        counts_df.select("n_rows", exploded_values), ["feature_no", "value"]
    )
    marginals = np.array(sorted(collect_bounded(marginals_df, MAX_VALUES))).reshape(
        -1, 3
    )
    offset = random_uniform(xxhash64(*group_cols), "donors", seed).alias("_offset")
    feature_schema = ", ".join(f"{name} double" for name in task.features)
    variants_df = counts_df.select(
        *as_doubles(task.features), task.label, "n_rows", offset
    ).mapInArrow(
        partial(_generate_variants, marginals, group_cols),
        f"{feature_schema}, {task.label} bigint, _changed bigint, _takers bigint, _donors bigint",
    )
    # Use exact integer weights so the sums do not depend on row order.
    weight = col("_takers").cast("decimal(19)") * col("_donors").cast("decimal(18)")
    correct_weight = F.sum(when(col("actual") == col("predicted"), weight).otherwise(0))
    scores_df = (
        classify(spread(variants_df, task.features), task, models)
        .groupBy("model", "_changed")
        .agg(
            (correct_weight.cast("double") / F.sum(weight).cast("double")).alias(
                "score"
            )
        )
        .groupBy("model")
        .agg(expr("sort_array(collect_list(struct(_changed, score))).score AS scores"))
    )
    exploded_features = posexplode(lit(list(task.features))).alias(
        "feature_no", "feature"
    )
    return scores_df.select("*", exploded_features).selectExpr(
        "model",
        "feature",
        f"{int(marginals[marginals[:, 0] == 0, 2].sum())}L AS n_rows",
        "scores[0] AS accuracy",
        "scores[feature_no + 1] AS shuffled_accuracy",
        "scores[0] - scores[feature_no + 1] AS importance",
    )


def _generate_variants(
    marginals: np.ndarray, cell: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each distinct row unchanged, then with one feature replaced at a time.

    An output row's weight is `_takers * _donors`.
    """
    output_cols = [*cell, "_changed", "_takers", "_donors"]
    for batch in batches:
        for start in range(0, batch.num_rows, _CELLS_PER_BATCH):
            *x, labels, n_rows, offset = map(
                np.asarray, batch.slice(start, _CELLS_PER_BATCH).columns
            )
            labels = labels.astype(np.int64)
            ones = np.ones_like(n_rows)
            yield pa.record_batch(
                [*x, labels, _BASELINE * ones, n_rows, ones], output_cols
            )
            for i in range(len(x)):
                values, counts = marginals[marginals[:, 0] == i, 1:].T
                row_indices, value_indices, *weight_factors = _allocate_variant_weights(
                    n_rows, offset, counts.astype(np.int64)
                )
                permuted = [
                    values[value_indices] if j == i else column[row_indices]
                    for j, column in enumerate(x)
                ]
                yield pa.record_batch(
                    [
                        *permuted,
                        labels[row_indices],
                        i * ones[row_indices],
                        *weight_factors,
                    ],
                    output_cols,
                )


def _allocate_variant_weights(
    n_rows: np.ndarray, offset: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each variant's source row index, replacement value index and two weight factors."""
    max_samples = DONORS_PER_ROW * n_rows
    n_samples = np.minimum(max_samples, len(counts))
    row_indices = np.repeat(np.arange(len(n_samples)), n_samples)
    sample_indices = (
        np.arange(len(row_indices)) - (n_samples.cumsum() - n_samples)[row_indices]
    )
    quantile = (
        (sample_indices + offset[row_indices]) / n_samples[row_indices] * counts.sum()
    )
    is_exact = n_samples[row_indices] == len(counts)
    value_indices = np.where(
        is_exact, sample_indices, counts.cumsum().searchsorted(quantile)
    )
    value_weights = np.where(is_exact, counts[value_indices], counts.sum())
    return (
        row_indices,
        value_indices,
        np.where(is_exact, max_samples[row_indices], 1),
        value_weights,
    )
