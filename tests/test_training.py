"""Tests for the held-out accuracy and published output of the training queries and jobs."""

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from kerbside.domain import Task
from kerbside.functions.risk import rule_class
from kerbside.jobs.evaluation import read_training_results
from kerbside.jobs.tuning import cross_validate
from kerbside.models.training_set import TrainingSet
from kerbside.operators.features import build_vector_task
from kerbside.operators.sampling import stratified_split
from kerbside.plans import training
from kerbside.runtime import create_local_dataframe
from kerbside.sources.tables import read_table
from kerbside.sources.versions import Versions

PROBABILITY_COLUMNS = ["p_slight", "p_serious", "p_fatal"]


def accuracy(predictions: pd.DataFrame, group_col: str) -> pd.Series:
    return (
        (predictions.actual == predictions.predicted)
        .groupby(predictions[group_col])
        .mean()
    )


@pytest.fixture
def output(spark, tmp_path, monkeypatch):
    """Redirect training query output to a temporary version store and return the store."""
    monkeypatch.setattr(training, "scratch_folder", lambda *_: str(tmp_path))
    return Versions(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("features", "classes", "message"),
    [
        (("a b",), (0, 1), "plain identifiers"),
        (("Fold",), (0, 1), "rename"),
        (("x",), (1, 0), "ascending"),
    ],
)
def test_task_rejects_invalid_features_or_classes(features, classes, message):
    with pytest.raises(ValueError, match=message):
        Task("id", features, "y", classes)


def test_weighted_scaler_is_numerically_stable_for_large_values(spark):
    df = spark.range(4000).selectExpr("id", "1e9 + id % 4 AS a", "0.1D AS b", "0 AS y")
    training_set = TrainingSet(df, Task("id", ("a", "b"), "y", (0, 1)))
    assert training_set.scaler.center == (1e9 + 1.5, 0.1)
    assert (
        training_set.scaler.spread == (pytest.approx(1.25**0.5), 1)
        and training_set.gamma == 1
    )


def test_vector_task_excludes_invalid_vectors_and_singleton_classes(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [
        [1, 2],
        [3, 4],
        [5, 6],
        [7, 8],
        [9, 9],
        [1, nan],
        [-inf, 1],
        [1, None],
        [1],
        None,
    ]
    labels = [4, 4, -1, -1, 7, 7, 7, 7, 7, 7]
    vectors_df = create_local_dataframe(
        spark, zip(range(10), vectors, labels), "id int, v array<float>, y int"
    )
    features_df, task = build_vector_task(vectors_df, "id", "v", "y", width=2)
    assert task.classes == (-1, 4)
    assert sorted(row.id for row in task.usable(features_df).collect()) == [0, 1, 2, 3]
