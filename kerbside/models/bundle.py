"""The scaler and the models that are saved, loaded and served together."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbside.domain import CLASSES, MODEL_NAMES
from kerbside.models.forest import Forest
from kerbside.models.inference import Classifier, score_routed
from kerbside.models.network import Network
from kerbside.models.scaler import Scaler
from kerbside.models.spark_ml import SparkMLModel
from kerbside.models.svm import Svm
from kerbside.runtime import run_in_parallel
from kerbside.sources import files
from kerbside.sources.tables import table_path

METADATA_FILE = "bundle.json"

# Models with these keys and types are stored next to the scaler. Others get their own subfolder.
_DEFAULT_MODEL_TYPES = {
    "rf": Forest.__name__,
    "svm": Svm.__name__,
    "nn": Network.__name__,
}


@dataclass(frozen=True)
class Bundle:
    """Models keyed by the name used in requests, and the scaler fitted on their training data."""

    scaler: Scaler
    models: Mapping[str, Classifier | SparkMLModel]

    def __post_init__(self) -> None:
        if len({model.classes for model in self.models.values()}) != 1:
            raise ValueError(
                "a bundle needs at least one model, and the same classes in all"
            )

    @property
    def classes(self) -> tuple[int, ...]:
        return next(iter(self.models.values())).classes

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Bundle":
        """Load a saved bundle, falling back to the models stored with the register's tables.

        Raises an error if the metadata file or anything it references is missing.
        """
        if files.exists(spark, f"{folder}/{METADATA_FILE}"):
            metadata = files.read_json(spark, f"{folder}/{METADATA_FILE}")
            bundle = cls._restore(
                spark, folder, metadata["classes"], metadata["models"]
            )
            if list(bundle.scaler.features) != metadata["features"]:
                raise ValueError(
                    f"the scaler in {folder} is not the one that was saved there"
                )
            return bundle
        if files.exists(spark, table_path(folder, "severity_classes")):
            return cls.from_tables(spark, folder)
        raise FileNotFoundError(f"the saved models in {folder} lack {METADATA_FILE}")

    @classmethod
    def from_tables(cls, spark: SparkSession, folder: str) -> "Bundle":
        """Load the three severity models from a folder of register tables."""
        return cls._restore(spark, folder, CLASSES, _DEFAULT_MODEL_TYPES)

    @classmethod
    def _restore(
        cls,
        spark: SparkSession,
        folder: str,
        classes: Sequence[int],
        model_types: Mapping[str, str],
    ) -> "Bundle":
        registry = Classifier.kinds | {SparkMLModel.__name__: SparkMLModel}
        if unknown_types := set(model_types.values()) - set(registry):
            raise ValueError(
                f"import the classes {sorted(unknown_types)} before loading {folder}"
            )
        scaler = Scaler.load(spark, folder)
        loaders = [
            partial(
                registry[model_type].restore,
                spark,
                _model_folder(folder, key, model_type),
                scaler,
                classes,
            )
            for key, model_type in model_types.items()
        ]
        return cls(
            scaler, dict(zip(model_types, run_in_parallel(spark, loaders), strict=True))
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the scaler and models, then write the metadata: features, classes and model keys."""
        model_types = {key: type(model).__name__ for key, model in self.models.items()}
        writers = [
            partial(
                self.models[key].save, spark, _model_folder(folder, key, model_type)
            )
            for key, model_type in model_types.items()
        ]
        run_in_parallel(spark, [partial(self.scaler.save, spark, folder), *writers])
        metadata = {
            "features": self.scaler.features,
            "classes": self.classes,
            "models": model_types,
        }
        files.write_json(spark, f"{folder}/{METADATA_FILE}", metadata)

    def answer(self, requests: DataFrame) -> DataFrame:
        """Score each parsed request with its `model`, adding `severity_index` and `probabilities`.

        Both columns are null for a failed request. `requests` may be a streaming DataFrame. Raises
        ValueError if the bundle lacks the models or classes to score every valid request.
        """
        classifiers = {
            key: model
            for key, model in self.models.items()
            if isinstance(model, Classifier)
        }
        if self.classes != CLASSES or not classifiers.keys() >= MODEL_NAMES.keys():
            raise ValueError(
                f"requests need the models {list(MODEL_NAMES)} for classes {CLASSES}"
            )
        evaluators = {key: classifiers[key].evaluate for key in MODEL_NAMES}
        scores = score_routed(
            col("model"), evaluators, self.scaler.features, Classifier.output_fields
        )
        return requests.withColumn("scores", scores).selectExpr(
            *requests.columns,
            "scores.predicted AS severity_index",
            "scores.probabilities",
        )


def _model_folder(folder: str, key: str, model_type: str) -> str:
    return (
        folder
        if _DEFAULT_MODEL_TYPES.get(key) == model_type
        else f"{folder}/model-{quote(key, safe='')}"
    )
