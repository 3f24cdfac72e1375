"""Champion/challenger retraining: new models are promoted only if they perform better."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from kerbside.domain import SEED, Task
from kerbside.jobs.training import fit_bundle
from kerbside.models.bundle import Bundle
from kerbside.models.experiment import Experiment
from kerbside.models.selection import LEARNERS, Learners, count_cell_predictions
from kerbside.operators.rows import sum_counts
from kerbside.operators.sampling import IS_TEST
from kerbside.sources import files
from kerbside.sources.versions import Versions

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PromotionResult:
    """The published directory, challenger bundle, promotion flag and rows with their `split`."""

    folder: str
    challenger: Bundle
    promoted: bool
    split: DataFrame


def retrain_and_promote(
    df: DataFrame,
    task: Task,
    champion: Bundle,
    output_dir: str,
    learners: Learners = LEARNERS,
    seed: int = SEED,
) -> PromotionResult:
    """Train a challenger bundle and evaluate it against `champion` on the same holdout set.

    The challenger is published if its models make more correct predictions in total; otherwise the
    champion is republished. The bundle is published atomically with its scaler and `decision.json`,
    so an interrupted job never leaves a mix of old and new models in production. The comparison is
    biased toward the champion if it was trained on any of the holdout rows.
    """
    is_same_task = (champion.scaler.features, champion.classes) == (
        task.features,
        task.classes,
    )
    if not is_same_task or champion.models.keys() != learners.keys():
        raise ValueError(
            "the saved bundle must have the same features, classes and model keys"
        )
    spark = df.sparkSession
    experiment = Experiment(df, task, None, seed)
    bundles = {"saved": champion, "new": fit_bundle(experiment.train, learners)}
    test_cells = experiment.cells_by_split.filter(IS_TEST)
    n_test_rows = sum_counts(test_cells, []).first().n_rows
    n_correct = {
        name: _count_correct_by_model(test_cells, task, bundle)
        for name, bundle in bundles.items()
    }
    promoted = sum(n_correct["new"].values()) > sum(n_correct["saved"].values())
    accuracy = {
        name: {key: n / n_test_rows for key, n in counts.items()}
        for name, counts in n_correct.items()
    }
    decision = {"promoted": promoted, "test_rows": n_test_rows, "accuracy": accuracy}
    with Versions(spark, output_dir).publish() as version_dir:
        bundles["new" if promoted else "saved"].save(spark, version_dir)
        files.write_json(spark, f"{version_dir}/decision.json", decision)
    log.info("retrained into %s: %s", version_dir, decision)
    return PromotionResult(version_dir, bundles["new"], promoted, experiment.split)


def _count_correct_by_model(
    cells: DataFrame, task: Task, bundle: Bundle
) -> dict[str, int]:
    correct_df = count_cell_predictions(cells, task, bundle.models).filter(
        "actual = predicted"
    )
    return dict.fromkeys(bundle.models, 0) | dict(
        sum_counts(correct_df, ["model"]).collect()
    )
