"""Adapter that wraps any `pyspark.ml` classifier as a learner for cross-validation or comparison."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, get, lit, struct

from kerbside.models.scaler import Scaler
from kerbside.models.training_set import TrainingSet
from kerbside.sources import files


@dataclass(frozen=True)
class SparkMLModel:
    """A fitted `pyspark.ml` model. Features are scaled first if a scaler is set."""

    model: Model
    features: tuple[str, ...]
    classes: tuple[int, ...]
    scaler: Scaler | None

    def with_class(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted class as column `output_col`."""
        input_df = df.select(
            struct("*").alias("row"), _build_feature_vector(self.features, self.scaler)
        )
        predicted_class = get(lit(list(self.classes)), col("prediction").cast("int"))
        return self.model.transform(input_df).select(
            "row.*", predicted_class.alias(output_col)
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save as a single-stage pipeline, which can be loaded without knowing the model type."""
        PipelineModel([self.model]).write().session(spark).save(f"{model_dir}/pipeline")
        files.write_json(
            spark, f"{model_dir}/inputs.json", {"scaled": self.scaler is not None}
        )

    @classmethod
    def restore(
        cls, spark: SparkSession, model_dir: str, scaler: Scaler, classes: Sequence[int]
    ) -> "SparkMLModel":
        if not files.exists(spark, f"{model_dir}/inputs.json"):
            raise FileNotFoundError(f"the saved models lack {model_dir}")
        is_scaled = files.read_json(spark, f"{model_dir}/inputs.json")["scaled"]
        (model,) = (
            PipelineModel.read().session(spark).load(f"{model_dir}/pipeline").stages
        )
        return cls(
            model, scaler.features, tuple(classes), scaler if is_scaled else None
        )


@dataclass(frozen=True)
class SparkMLLearner:
    """Fits `estimator` on columns `features` and `label`; `weight` holds balanced class weights."""

    estimator: Estimator
    scaled: bool = False

    def fit(self, data: TrainingSet) -> SparkMLModel:
        data.require_rows()
        task = data.task
        scaler = data.scaler if self.scaled else None
        train_df = data.rows.select(
            _build_feature_vector(task.features, scaler),
            task.class_no().alias("label"),
            get(lit(data.class_weights.tolist()), task.class_no()).alias("weight"),
        )
        return SparkMLModel(
            self.estimator.copy().fit(train_df), task.features, task.classes, scaler
        )


def _build_feature_vector(features: Sequence[str], scaler: Scaler | None) -> Column:
    values = array(*(scaler.column(name) if scaler else name for name in features))
    return array_to_vector(values.cast("array<double>")).alias("features")
