"""Model selection: fit several learners on the same data and evaluate them on held-out rows."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, inline, lit, struct, when

from kerbside.domain import Task
from kerbside.models.forest_learner import ForestLearner
from kerbside.models.inference import Classifier, predict_classes_routed
from kerbside.models.network_learner import NetworkLearner
from kerbside.models.spark_ml import SparkMLModel
from kerbside.models.svm_learner import SvmLearner
from kerbside.models.training_set import CrossValidationFolds, TrainingSet
from kerbside.operators.metrics import compute_fold_accuracy
from kerbside.operators.rows import count_rows, spread, sum_counts
from kerbside.runtime import run_in_parallel

Models = Mapping[str, Classifier | SparkMLModel]


class Learner(Protocol):
    def fit(self, data: TrainingSet) -> Classifier | SparkMLModel: ...


Learners = Mapping[str, Learner]

LEARNERS = {
    "rf": ForestLearner(),
    "svm": SvmLearner(calibrate=True),
    "nn": NetworkLearner(),
}


def without_calibration(learners: Learners) -> Learners:
    """Return the learners with calibration disabled. This changes probabilities, never classes."""
    return {
        key: (
            replace(learner, calibrate=False)
            if isinstance(learner, SvmLearner)
            else learner
        )
        for key, learner in learners.items()
    }


def fit_models(data: TrainingSet, learners: Learners = LEARNERS) -> Models:
    """Fit the learners in parallel."""
    fit_jobs = [partial(learner.fit, data) for learner in learners.values()]
    return dict(
        zip(learners, run_in_parallel(data.rows.sparkSession, fit_jobs), strict=True)
    )


def classify(df: DataFrame, task: Task, models: Models) -> DataFrame:
    """Return one row per input row and `model`, with the `actual` label and `predicted` class."""
    return _classify_routed(df, task, lit(0), [models])


def count_predictions(
    df: DataFrame, task: Task, models: Models, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return `n_rows` per group, model, actual and predicted class, scoring duplicates once."""
    counts_df = count_rows(task.usable(df), [*group_cols, *task.features, task.label])
    return count_cell_predictions(counts_df, task, models, group_cols)


def count_cell_predictions(
    counts_df: DataFrame, task: Task, models: Models, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Like `count_predictions`, but for pre-aggregated rows with an `n_rows` column."""
    predictions_df = classify(spread(counts_df, task.features), task, models)
    return sum_counts(predictions_df, [*group_cols, "model", "actual", "predicted"])


def fit_folds(folds: CrossValidationFolds, learners: Learners) -> list[Models]:
    """Fit each fold's models using only the other folds, including for the scaler and weights."""
    fit_jobs = [
        partial(fit_models, data, without_calibration(learners))
        for data in folds.training_sets
    ]
    return run_in_parallel(folds.rows.sparkSession, fit_jobs)


def predict_out_of_fold(
    folds_df: DataFrame, task: Task, models_by_fold: Sequence[Models]
) -> DataFrame:
    """Classify each row with the models that held out its `fold`, in a single pass."""
    return _classify_routed(folds_df, task, F.col("fold"), models_by_fold)


def accuracy_by_fold(
    folds: CrossValidationFolds, models_by_fold: Sequence[Models]
) -> DataFrame:
    """Return `n_rows` and `accuracy` per model and fold."""
    counts_df = spread(folds.cells, folds.task.features)
    return compute_fold_accuracy(
        predict_out_of_fold(counts_df, folds.task, models_by_fold), ["model"], "n_rows"
    )


def _classify_routed(
    df: DataFrame, task: Task, route_index: Column, model_sets: Sequence[Models]
) -> DataFrame:
    """Like `classify`, but score each row with the model set at `route_index`."""
    native_keys = [
        key for key, model in model_sets[0].items() if isinstance(model, Classifier)
    ]
    scored_df = df
    class_cols = {key: F.col("_classes")[i] for i, key in enumerate(native_keys)}
    if native_keys:
        native_sets = [[models[key] for key in native_keys] for models in model_sets]
        scored_df = scored_df.withColumn(
            "_classes", predict_classes_routed(route_index, native_sets)
        )
    for i, key in enumerate(key for key in model_sets[0] if key not in native_keys):
        col_names = [f"_class_{i}_{j}" for j in range(len(model_sets))]
        for col_name, models in zip(col_names, model_sets, strict=True):
            scored_df = models[key].with_class(scored_df, col_name)
        class_cols[key] = coalesce(
            *(when(route_index == j, F.col(name)) for j, name in enumerate(col_names))
        )
    predictions = array(
        *(struct(lit(key), col.alias("code")) for key, col in class_cols.items())
    )
    return scored_df.select(
        *df.columns, inline(predictions).alias("model", "predicted")
    ).withColumnRenamed(task.label, "actual")
