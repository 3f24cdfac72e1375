"""Feature standardisation using the mean and population standard deviation.

MLlib's scaler uses the sample standard deviation and maps constant features to 0, so its output
would not match the inputs the saved models were fitted on.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from kerbside.models.storage import read_model_table, write_model_table
from kerbside.operators.features import compute_feature_moments

_TABLE = "feature_specs"


@dataclass(frozen=True)
class Scaler:
    """Standardises each feature as (value - center) / spread."""

    features: tuple[str, ...]
    center: tuple[float, ...]
    spread: tuple[float, ...]

    @classmethod
    def fit(cls, train_df: DataFrame, features: Sequence[str]) -> "Scaler":
        """Fit on the training data. Empty input produces a scaler with no features."""
        table = (
            compute_feature_moments(train_df, features).toArrow().sort_by("feature_no")
        )
        return cls(
            *(tuple(table[name].to_pylist()) for name in ("feature", "mean", "scale"))
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "Scaler":
        table = read_model_table(spark, model_dir, _TABLE, "feature_no")
        return cls(
            *(
                tuple(table[name].to_pylist())
                for name in ("feature", "center", "spread")
            )
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        rows = zip(
            self.features,
            range(len(self.features)),
            self.center,
            self.spread,
            strict=True,
        )
        schema = "feature string, feature_no int, center double, spread double"
        write_model_table(spark, model_dir, _TABLE, rows, schema)

    def column(self, feature: str) -> Column:
        """Return the scaled feature column, or null if the scaler was not fitted on it."""
        if feature not in self.features:
            return lit(None).cast("double")
        index = self.features.index(feature)
        return expr(f"({feature} - {self.center[index]!r}D) / {self.spread[index]!r}D")

    def apply(self, x: np.ndarray) -> np.ndarray:
        return (x - self.center) / self.spread
