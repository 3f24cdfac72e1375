import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import format_string

from kerbside.domain import Task
from kerbside.operators import sampling
from kerbside.runtime import create_local_dataframe

TASK = Task("id", ("x",), "y", (0, 1, 2))
class_counts = st.dictionaries(st.integers(0, 9), st.integers(1, 10**13), min_size=1)


def make_labelled_df(spark, *counts):
    labels = [code for code, count in enumerate(counts) for _ in range(count)]
    rows = [(row_id, 1, label) for row_id, label in enumerate(labels)]
    invalid_rows = [(-1, None, 0), (-2, 1, None), (-3, 1, 9)]
    return create_local_dataframe(spark, rows + invalid_rows, "id bigint, x int, y int")


@given(class_counts)
def test_holdout_is_exact_and_proportional(counts):
    sizes = sampling.compute_holdout_sizes(counts, 0.2)
    total = sum(counts.values())
    holdout_total = -(-total // 5)
    assert sum(test_size for test_size, _ in sizes.values()) == holdout_total
    for label, (test_size, train_size) in sizes.items():
        assert test_size + train_size == counts[label] and train_size >= 0
        assert abs(test_size * total - holdout_total * counts[label]) < total


@given(class_counts, st.integers(2, 12))
def test_folds_are_balanced_overall_and_per_class(counts, num_folds):
    sizes = np.array(list(sampling.compute_fold_sizes(counts, num_folds).values()))
    assert sizes.sum(axis=1).tolist() == [counts[label] for label in sorted(counts)]
    assert np.ptp(sizes, axis=1).max() <= 1 and np.ptp(sizes.sum(axis=0)) <= 1


def test_holdout_allocates_by_largest_remainder_then_lowest_class():
    assert sampling.compute_holdout_sizes({0: 5, 1: 4, 2: 2}, 0.2) == {
        0: [1, 4],
        1: [1, 3],
        2: [1, 1],
    }
    assert sampling.compute_holdout_sizes({2: 2, 1: 2}, 0.2) == {1: [1, 1], 2: [0, 2]}
    assert sampling.compute_holdout_sizes({0: 30}, 0.1) == {0: [3, 27]}


def test_stratified_split_rejects_singleton_class(spark):
    with pytest.raises(ValueError, match="only one row"):
        sampling.stratified_split(make_labelled_df(spark, 5, 1, 3), TASK)


def test_stratified_split_is_exact_with_string_keys(spark):
    df = make_labelled_df(spark, 50, 30, 20).withColumn(
        "id", format_string("row %d", "id")
    )
    assert sampling.stratified_split(df, TASK).where("split = 'test'").count() == 20
