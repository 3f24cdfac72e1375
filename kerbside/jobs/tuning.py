"""Jobs for standalone cross-validation and random forest hyperparameter search."""

from collections.abc import Sequence
from functools import partial
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame

from kerbside.domain import SEED, Task
from kerbside.models import selection
from kerbside.models.forest_learner import ForestLearner
from kerbside.models.selection import LEARNERS, Learners
from kerbside.models.training_set import CrossValidationFolds, TrainingSet
from kerbside.operators import metrics
from kerbside.operators.sampling import FOLDS, IS_TEST, IS_TRAIN, stratified_split
from kerbside.runtime import (
    run_in_parallel,
    create_local_dataframe,
    materialize_bounded,
)
from kerbside.sources.tables import write_tables
from kerbside.sources.versions import Versions

_TRIAL_SCHEMA = """
    trees int, max_depth int, cv_rows bigint, cv_accuracy double, chosen boolean,
    test_accuracy double"""


class _Trial(NamedTuple):
    trees: int
    max_depth: int
    cv_rows: int
    cv_accuracy: float
    chosen: bool = False
    test_accuracy: float | None = None


def cross_validate(
    df: DataFrame,
    task: Task,
    output_path: str,
    learners: Learners = LEARNERS,
    n_folds: int = FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Cross-validate the learners on the same folds, and return their out-of-fold predictions.

    Publishes the `predictions`, `fold_accuracy` and `summary` (unweighted mean accuracy) tables.
    """
    spark = df.sparkSession
    cv_folds = CrossValidationFolds(df.select(*task.columns), task, n_folds, seed)
    scored_df = selection.predict_out_of_fold(
        cv_folds.rows, task, selection.fit_folds(cv_folds, learners)
    )
    predictions_df = scored_df.select("model", task.key, "fold", "actual", "predicted")
    with Versions(spark, output_path).publish() as version_dir:
        write_tables(version_dir, predictions=predictions_df)
        saved_df = spark.read.schema(predictions_df.schema).parquet(
            f"{version_dir}/predictions"
        )
        accuracy_df = materialize_bounded(
            metrics.compute_fold_accuracy(saved_df, ["model"]), len(learners) * n_folds
        )
        write_tables(
            version_dir,
            fold_accuracy=accuracy_df,
            summary=metrics.summarize_cv_scores(accuracy_df, ["model"]),
        )
    return saved_df


def search_forest(
    df: DataFrame,
    task: Task,
    output_path: str,
    tree_counts: Sequence[int] = (50, 200),
    depths: Sequence[int] = (6, 12),
    n_folds: int = FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Grid search tree count and depth on the training set, then test and publish the best forest.

    Ties are broken by lowest depth, then fewest trees. Each fold needs only one fit, since every
    candidate is a truncation of the largest forest.
    """
    spark = df.sparkSession
    largest_learner = ForestLearner(trees=max(tree_counts), max_depth=max(depths))
    split_df = stratified_split(df.select(*task.columns), task, seed=seed)
    train_df = split_df.filter(IS_TRAIN)
    param_grid = list(product(tree_counts, depths))
    trials, full_forest = run_in_parallel(
        spark,
        [
            lambda: _cross_validate_grid(
                CrossValidationFolds(train_df, task, n_folds, seed),
                largest_learner,
                param_grid,
            ),
            lambda: largest_learner.fit(TrainingSet(train_df, task, seed)),
        ],
    )
    best_trial = min(
        trials, key=lambda trial: (-trial.cv_accuracy, trial.max_depth, trial.trees)
    )
    forest = full_forest.truncated(best_trial.trees, best_trial.max_depth)
    confusion_df = selection.count_predictions(
        split_df.filter(IS_TEST), task, {"rf": forest}
    )
    scores_df = metrics.compute_overall_scores(
        metrics.compute_class_scores(confusion_df, [], task.classes, "n_rows"), []
    )
    with Versions(spark, output_path).publish() as version_dir:
        test_scores, _ = run_in_parallel(
            spark, [scores_df.first, partial(forest.save, spark, version_dir)]
        )
    trials[trials.index(best_trial)] = best_trial._replace(
        chosen=True, test_accuracy=test_scores.accuracy
    )
    return create_local_dataframe(spark, trials, _TRIAL_SCHEMA)


def _cross_validate_grid(
    cv_folds: CrossValidationFolds,
    largest_learner: ForestLearner,
    param_grid: list[tuple[int, int]],
) -> list[_Trial]:
    params_by_name = {
        f"{trees} trees of depth {depth}": (trees, depth) for trees, depth in param_grid
    }
    candidates = [
        {
            name: fold_models["rf"].truncated(*params)
            for name, params in params_by_name.items()
        }
        for fold_models in selection.fit_folds(cv_folds, {"rf": largest_learner})
    ]
    summary_df = metrics.summarize_cv_scores(
        selection.accuracy_by_fold(cv_folds, candidates), ["model"]
    )
    return sorted(
        _Trial(*params_by_name[r.model], r.n_rows, r.cv_accuracy)
        for r in summary_df.collect()
    )
