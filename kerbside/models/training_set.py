"""Training data aggregated into row counts, and the summary statistics shared by the estimators.

Every estimator accepts a count in place of duplicate rows. With categorical features, this reduces
any number of rows to a few hundred thousand cells (distinct combinations of features and label),
which keeps iterative fitting cheap. Without duplicates there is one cell per row; either way, the
data stays distributed.
"""

import math
import threading
from collections.abc import Callable, Sequence
from functools import wraps

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, log, posexplode, xxhash64

from kerbside.domain import SEED, Task
from kerbside.functions.draws import random_uniform
from kerbside.functions.literals import nested_literal
from kerbside.functions.numbers import as_doubles
from kerbside.models.blocks import Blocks
from kerbside.models.scaler import Scaler
from kerbside.operators.features import compute_balanced_weights
from kerbside.operators.rows import count_rows, sum_counts
from kerbside.operators.sampling import (
    FOLDS,
    SplitSpec,
    apply_split_spec,
    make_fold_validation_spec,
    make_fold_spec,
    make_validation_spec,
)
from kerbside.runtime import checkpoint_dataframe

CALIBRATION_SPLIT_SPEC = make_fold_spec(FOLDS, "calibration")

# Values are centered on the median of this many cells before summing. This only affects rounding.
_CENTERING_SAMPLE_SIZE = 63

# Significant digits kept by the scaler. Further digits depend on summation order and would make
# neural network training nondeterministic.
_SCALER_DIGITS = 11


def _thread_safe_cached_property(compute: Callable) -> property:
    """Create a lazy property that is computed only once, even under concurrent access."""

    @wraps(compute)
    def getter(self):
        with self._locks.setdefault(compute, threading.Lock()):
            if compute not in self._values:
                self._values[compute] = compute(self)
            return self._values[compute]

    return property(getter)


class TrainingSet:
    """The valid rows of a table. A model fitted on this set sees no other data.

    If `counts_df` provides precomputed counts by features and label, the rows are rescanned only
    when a `role` or calibration `fold` is needed and missing from those counts.
    `concurrent_fits` is the number of training sets fitted in parallel that share the cores.
    """

    def __init__(
        self,
        rows: DataFrame,
        task: Task,
        seed: int = SEED,
        counts_df: DataFrame | None = None,
        concurrent_fits: int = 1,
    ):
        self.rows = task.usable(rows).select(*task.columns)
        self.task = task
        self.seed = seed
        self.cores = math.ceil(
            rows.sparkSession.sparkContext.defaultParallelism / concurrent_fits
        )
        self._counted = counts_df
        self._locks, self._values = {}, {}

    @_thread_safe_cached_property
    def cells(self) -> DataFrame:
        """The distinct (features..., label) combinations, each with its `n_rows`."""
        columns = [*self.task.features, self.task.label]
        if self._counted is not None:
            return checkpoint_dataframe(sum_counts(self._counted, columns))
        return checkpoint_dataframe(count_rows(self.rows, columns))

    @_thread_safe_cached_property
    def cells_by_role(self) -> DataFrame:
        """Like `cells`, but also grouped by `role`: 'validation' (a stratified 10%) or 'fit'."""
        return self._cells_by("role", make_validation_spec())

    @_thread_safe_cached_property
    def cells_by_fold(self) -> DataFrame:
        """Like `cells`, but also grouped by the stratified calibration `fold`."""
        return self._cells_by("fold", CALIBRATION_SPLIT_SPEC)

    def sample(self, size: int) -> np.ndarray:
        """Return the features of up to `size` sampled cells, in random order."""
        return sample_cells(self.cells, self.task.features, size, self.seed)

    @property
    def class_counts(self) -> dict[int, int]:
        """The row count of each class present in the data."""
        return {code: n_rows for code, n_rows, _ in self._sizes}

    @property
    def n_rows(self) -> int:
        return sum(self.class_counts.values())

    @property
    def n_cells(self) -> int:
        return sum(n_cells for _, _, n_cells in self._sizes)

    @property
    def class_weights(self) -> np.ndarray:
        """Balanced class weights, in class order. Absent classes have weight 0."""
        weights = compute_balanced_weights(self.class_counts)
        return np.array([weights.get(code, 0.0) for code in self.task.classes])

    @property
    def scaler(self) -> Scaler:
        means, variances = self._moments
        center, scale = (
            tuple(float(f"{value:.{_SCALER_DIGITS}g}") for value in values)
            for values in (means, np.where(variances > 0, variances, 1) ** 0.5)
        )
        return Scaler(self.task.features, center, scale)

    @property
    def gamma(self) -> float:
        """The RBF gamma of the scaled features: 1 / the number of non-constant features."""
        return 1 / max(1, int((self._moments[1] > 0).sum()))

    def pack(self, cells_df: DataFrame, size: int, grain: int) -> Blocks:
        """Pack about `size` cells into blocks, replacing the label with `class_no`."""
        return Blocks.pack(
            self._numbered(cells_df), self.task.features, size, grain, self.cores
        )

    def pack_shards(self, cells_df: DataFrame, size: int, n_shards: int) -> Blocks:
        """Like `pack`, but with a fixed number of shards."""
        features = self.task.features
        return Blocks.pack_shards(
            self._numbered(cells_df), features, size, n_shards, self.cores
        )

    def require_rows(self) -> None:
        if len(self.task.classes) < 2:
            raise ValueError("there must be at least two classes to tell apart")
        if not self.n_rows:
            raise ValueError("there are no usable rows to learn from")

    def _cells_by(self, split_col: str, spec: SplitSpec) -> DataFrame:
        columns = [*self.task.features, self.task.label, split_col]
        if self._counted is not None and split_col in self._counted.columns:
            return checkpoint_dataframe(sum_counts(self._counted, columns))
        return checkpoint_dataframe(
            count_rows(apply_split_spec(self.rows, self.task, spec, self.seed), columns)
        )

    def _numbered(self, cells_df: DataFrame) -> DataFrame:
        label = self.task.label
        return cells_df.withColumn(label, self.task.class_no()).withColumnRenamed(
            label, "class_no"
        )

    @_thread_safe_cached_property
    def _sizes(self) -> list[tuple[int, int, int]]:
        return (
            self.cells.groupBy(self.task.label)
            .agg(F.sum("n_rows"), F.count("*"))
            .collect()
        )

    @_thread_safe_cached_property
    def _moments(self) -> tuple[np.ndarray, np.ndarray]:
        """Means and population variances, summed around a sample median for numerical stability."""
        self.require_rows()
        medians = np.quantile(
            self.sample(_CENTERING_SAMPLE_SIZE), 0.5, axis=0, method="lower"
        )
        values = posexplode(array(as_doubles(self.task.features))).alias(
            "feature_no", "value"
        )
        delta = (
            col("value")
            - nested_literal(medians.tolist(), "array<double>")[col("feature_no")]
        )
        sums_df = (
            self.cells.select("n_rows", values)
            .groupBy("feature_no")
            .agg(F.sum(col("n_rows") * delta), F.sum(col("n_rows") * delta * delta))
        )
        _, mean_delta, mean_squared_delta = (
            np.array(sorted(sums_df.collect())).T / self.n_rows
        )
        return medians + mean_delta, mean_squared_delta - mean_delta**2


class CrossValidationFolds:
    """The valid `rows` of a table with their stratified `fold`, and their `cells` by fold.

    The table is aggregated once, and every training set is derived from those counts. If the rows
    already have `fold` and `role` columns, pass their precomputed cells as `counts_df`.
    """

    def __init__(
        self,
        rows: DataFrame,
        task: Task,
        count: int = FOLDS,
        seed: int = SEED,
        counts_df: DataFrame | None = None,
    ):
        if counts_df is None:
            rows = apply_split_spec(rows, task, make_fold_validation_spec(count), seed)
            counts_df = checkpoint_dataframe(
                count_rows(rows, [*task.features, task.label, "fold", "role"])
            )
        self.task = task
        self.rows = rows
        self.cells = counts_df
        self.training_sets = [
            TrainingSet(
                rows.filter(is_train),
                task,
                seed,
                counts_df.filter(is_train).drop("fold"),
                count,
            )
            for is_train in (f"fold <> {fold}" for fold in range(count))
        ]


def sample_cells(
    cells_df: DataFrame, features: Sequence[str], size: int, seed: int
) -> np.ndarray:
    """Sample the features of up to `size` cells without replacement, weighted by `n_rows`.

    Each cell gets an exponentially distributed sort key with its count as the rate, and the cells
    with the smallest keys are selected (Efraimidis and Spirakis, 2006).
    """
    key_cols = [name for name in cells_df.columns if name != "n_rows"]
    sort_key = -log(random_uniform(xxhash64(*key_cols), "sample", seed)) / col("n_rows")
    keyed_df = cells_df.select(sort_key.alias("_wait"), *as_doubles(features))
    sampled_df = keyed_df.orderBy("_wait", *features).limit(size)
    return np.stack(sampled_df.toArrow().columns[1:], axis=1)
