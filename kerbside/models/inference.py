"""Batch and streaming inference for fitted models.

Scoring is a narrow transformation: the model is sent to the executors and no data is shuffled.
Encoded features repeat often, so each task scores a feature vector once and caches the result.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from itertools import batched
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, arrow_udf, lit, nullif, struct

from kerbside.models.scaler import Scaler
from kerbside.runtime import settle_worker, ship_package

# Model outputs by name. Each is a vector or matrix aligned with the rows of the feature matrix.
Outputs = dict[str, np.ndarray]
Evaluate = Callable[[np.ndarray], Outputs]

# A multiple of every tile height used by BLAS libraries, so no row falls in a partial tile.
_FIXED_BATCH_ROWS = 768

# Arrow batches are scored in chunks. The number of batches per chunk is this value divided by
# the number of feature columns or output columns, whichever is larger.
_COLUMN_BATCHES_PER_CHUNK = 256

_CLASSES_FIELD = "classes: array<int>"


class Classifier(ABC):
    """Base class for fitted models. Model size depends on hyperparameters, not on data volume."""

    features: tuple[str, ...]
    classes: tuple[int, ...]
    output_fields = "predicted: int, probabilities: array<double>"

    # Registry of subclasses by name, used to resolve the model types in a saved bundle.
    kinds: ClassVar[dict[str, type["Classifier"]]] = {}

    def __init_subclass__(cls) -> None:
        Classifier.kinds[cls.__name__] = cls

    @abstractmethod
    def evaluate(self, x: np.ndarray) -> Outputs:
        """Compute the `output_fields` for a matrix of unscaled features."""

    @abstractmethod
    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write the model as a table in `model_dir`."""

    @classmethod
    def restore(
        cls, spark: SparkSession, model_dir: str, scaler: Scaler, classes: Sequence[int]
    ) -> "Classifier":
        """Load a model from a saved bundle. By default, forwards its arguments to `load`."""
        return cls.load(spark, model_dir, scaler, classes)

    def transform(self, df: DataFrame) -> DataFrame:
        """Append the `output_fields` as columns, which are null if any feature is null."""
        return df.withColumn("_scores", self.scores()).select(*df.columns, "_scores.*")

    def scores(self) -> Column:
        """Return the `output_fields` as a struct column."""
        return score_memoized(
            with_fixed_batch_size(self.evaluate), self.features, self.output_fields
        )

    def _most_probable(self, probabilities: np.ndarray) -> Outputs:
        predicted = np.array(self.classes, np.int32)[probabilities.argmax(axis=1)]
        return {"predicted": predicted, "probabilities": probabilities}


def with_fixed_batch_size(evaluate: Evaluate) -> Evaluate:
    """Wrap `evaluate` to run on zero-padded batches of a fixed size.

    This bounds memory use and stops BLAS from switching to a routine that rounds differently on
    small batches, so a row's result does not depend on the other rows in its batch.
    """

    def evaluate_in_batches(x: np.ndarray) -> Outputs:
        n_batches = max(1, -(-len(x) // _FIXED_BATCH_ROWS))
        padded = np.pad(x, ((0, n_batches * _FIXED_BATCH_ROWS - len(x)), (0, 0)))
        results = [evaluate(batch) for batch in np.split(padded, n_batches)]
        return {
            name: np.concatenate([result[name] for result in results])[: len(x)]
            for name in results[0]
        }

    return evaluate_in_batches


def score_memoized(
    evaluate: Evaluate,
    columns: Sequence[Column | str],
    output_fields: str,
    max_memo_bytes: int = 128 << 20,
) -> Column:
    """Return a struct of `evaluate`'s outputs for the numeric `columns`, or null if any is null.

    Each task caches its results and clears the cache when it exceeds `max_memo_bytes`.
    """
    ship_package(SparkSession.active())
    width = len(columns)
    key_type = pa.binary(8 * width)

    @arrow_udf(f"struct<{output_fields}>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        settle_worker()
        cached_keys = pa.array([], key_type)
        cached_scores = []
        for chunk in batched(batches, _batches_per_chunk(evaluate, width)):
            rows = pa.concat_arrays(chunk)
            x = np.stack(
                [np.asarray(column, np.float64) for column in rows.flatten()], axis=1
            )
            keys = pa.Array.from_buffers(key_type, len(x), [None, pa.py_buffer(x)])
            encoded = pa.concat_arrays([cached_keys, keys]).dictionary_encode()
            distinct = np.frombuffer(encoded.dictionary.buffers()[1])
            uncached = distinct[
                len(cached_keys) * width : len(encoded.dictionary) * width
            ]
            cached_scores = [
                pa.concat_arrays(
                    [
                        *cached_scores,
                        _score_batch(evaluate, uncached.reshape(-1, width)),
                    ]
                )
            ]
            start = len(cached_keys)
            for batch in chunk:
                yield cached_scores[0].take(encoded.indices.slice(start, len(batch)))
                start += len(batch)
            cached_keys = encoded.dictionary
            if cached_keys.nbytes + cached_scores[0].nbytes > max_memo_bytes:
                cached_keys = cached_keys.slice(0, 0)
                cached_scores = []

    return score(struct(*columns))


def score_routed(
    route_key: Column,
    evaluators: Mapping[str | int, Evaluate],
    features: Sequence[str],
    output_fields: str,
) -> Column:
    """Score each row with the evaluator selected by `route_key`, in a single pass.

    Only outputs common to all evaluators are returned. They are null for an unknown key.
    """
    batched_evaluators = [
        with_fixed_batch_size(evaluate) for evaluate in evaluators.values()
    ]

    def evaluate_routed(x: np.ndarray) -> Outputs:
        row_indices = [
            np.flatnonzero(x[:, 0] == i) for i in range(len(batched_evaluators))
        ]
        results = [
            evaluate(x[indices, 1:])
            for evaluate, indices in zip(batched_evaluators, row_indices, strict=True)
        ]
        order = np.concatenate(row_indices).argsort()
        common_fields = [
            name for name in results[0] if all(name in result for result in results)
        ]
        return {
            name: np.concatenate([result[name] for result in results])[order]
            for name in common_fields
        }

    route_index = nullif(array_position(lit(list(evaluators)), route_key), lit(0)) - 1
    return score_memoized(
        evaluate_routed, [route_index.alias("_choice"), *features], output_fields
    )


def predict_classes(models: Sequence[Classifier]) -> Column:
    """Return an array column of each model's predicted class, computed in a single pass."""
    evaluate = with_fixed_batch_size(partial(_classes, models))
    return score_memoized(evaluate, models[0].features, _CLASSES_FIELD)["classes"]


def predict_classes_routed(
    route_index: Column, model_sets: Sequence[Sequence[Classifier]]
) -> Column:
    """Like `predict_classes`, but score each row with the model set at `route_index`."""
    evaluators = {i: partial(_classes, models) for i, models in enumerate(model_sets)}
    return score_routed(
        route_index, evaluators, model_sets[0][0].features, _CLASSES_FIELD
    )["classes"]


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), matrix.ravel())


def _classes(models: Sequence[Classifier], x: np.ndarray) -> Outputs:
    return {
        "classes": np.stack(
            [model.evaluate(x)["predicted"] for model in models], axis=1
        )
    }


def _batches_per_chunk(evaluate: Evaluate, width: int) -> int:
    outputs = evaluate(np.empty((0, width))).values()
    output_width = sum(math.prod(output.shape[1:]) for output in outputs)
    return max(1, _COLUMN_BATCHES_PER_CHUNK // max(width, output_width))


def _score_batch(evaluate: Evaluate, x: np.ndarray) -> pa.StructArray:
    is_invalid = ~np.isfinite(x).all(axis=1)
    outputs = evaluate(np.where(is_invalid[:, None], 0.0, x))
    arrays = [
        pa.array(output) if output.ndim == 1 else to_list_array(output)
        for output in outputs.values()
    ]
    return pa.StructArray.from_arrays(arrays, list(outputs), mask=pa.array(is_invalid))
