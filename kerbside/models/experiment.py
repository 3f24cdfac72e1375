"""Build every dataset needed for a full training run in five passes over the table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, inline, lit, struct

from kerbside.domain import SEED, Task
from kerbside.models.training_set import (
    CALIBRATION_SPLIT_SPEC,
    CrossValidationFolds,
    TrainingSet,
)
from kerbside.operators import sampling
from kerbside.operators.rows import count_rows
from kerbside.operators.sampling import FOLDS, IS_TEST, IS_TRAIN
from kerbside.runtime import checkpoint_dataframe


class Experiment:
    """The train/test `split` of the usable rows, the `train` set, and the cross-validation folds.

    Two passes compute the split boundaries over all rows, and two more compute those within the
    training rows. The fifth counts each row once per dataset it belongs to, and every dataset is
    aggregated from those counts. `folds=None` disables cross-validation.
    """

    def __init__(
        self, rows: DataFrame, task: Task, folds: int | None = FOLDS, seed: int = SEED
    ):
        self._task = task
        self._folds = folds
        self._seed = seed
        usable_df = task.usable(rows).select(*task.columns)
        cv_specs = [] if folds is None else [sampling.make_fold_validation_spec(folds)]
        all_row_specs = [sampling.make_train_test_spec()]
        train_specs = [sampling.make_validation_spec(), CALIBRATION_SPLIT_SPEC]
        split_cols, *all_cv_cols = sampling.build_split_columns(
            usable_df, task, all_row_specs + cv_specs, seed
        )
        self.split = usable_df.withColumns(split_cols)
        train_df = self.split.filter(IS_TRAIN)
        role_cols, fold_cols, *train_cv_cols = sampling.build_split_columns(
            train_df, task, train_specs + cv_specs, seed
        )

        # Map each dataset to its row filter and its fold and role columns.
        self._uses = {
            "train": (IS_TRAIN, fold_cols | role_cols),
            "test": (IS_TEST, {"fold": lit(0), "role": lit("")}),
        }
        if cv_specs:
            self._uses["folds of all"] = ("true", *all_cv_cols)
            self._uses["folds of train"] = (IS_TRAIN, *train_cv_cols)
        assignments = (
            struct(expr(predicate), lit(dataset), columns["fold"], columns["role"])
            for dataset, (predicate, columns) in self._uses.items()
        )
        exploded = inline(array(*assignments)).alias(
            "_takes_part", "split", "fold", "role"
        )
        group_cols = [*task.features, task.label]
        assigned_df = self.split.select(*group_cols, exploded).filter("_takes_part")
        self._cells = checkpoint_dataframe(
            count_rows(assigned_df, [*group_cols, "split", "fold", "role"])
        )
        self.train = TrainingSet(train_df, task, seed, self._cells.filter(IS_TRAIN))

    @property
    def cells_by_split(self) -> DataFrame:
        """Counts of usable rows, grouped by features, label and `split`."""
        return self._cells.filter(f"{IS_TRAIN} OR {IS_TEST}")

    def folds(self, use_all_rows: bool) -> CrossValidationFolds:
        """Return the cross-validation folds over all usable rows, or only the training rows."""
        dataset = "folds of all" if use_all_rows else "folds of train"
        predicate, columns = self._uses[dataset]
        assigned_df = self.split.filter(predicate).withColumns(columns)
        counts_df = self._cells
        return CrossValidationFolds(
            assigned_df,
            self._task,
            self._folds,
            self._seed,
            counts_df.filter(counts_df["split"] == dataset),
        )
