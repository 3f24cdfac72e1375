"""Fitted one-vs-one kernel SVM, persisted to `svm_pairs`."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import expr

from kerbside.models.inference import Classifier, Outputs
from kerbside.models.kernel import rbf_kernel
from kerbside.models.scaler import Scaler
from kerbside.models.storage import read_model_table, write_model_table

_TABLE = "svm_pairs"
_MIN_PROBABILITY = 1e-7


class BinarySvm(NamedTuple):
    """Binary classifier for one pair of classes. A positive margin predicts `low_class`."""

    pair: str
    low_class: int
    high_class: int
    gamma: float
    intercept: float
    sigmoid_a: float
    sigmoid_b: float
    vectors: np.ndarray
    coefficients: np.ndarray


@dataclass(frozen=True, eq=False)
class Svm(Classifier):
    """Predicts by one-vs-one voting, so the predicted class may not be the most probable one."""

    scaler: Scaler
    classes: tuple[int, ...]
    machines: tuple[BinarySvm, ...]

    output_fields = f"{Classifier.output_fields}, margins: array<double>"

    @property
    def features(self) -> tuple[str, ...]:
        return self.scaler.features

    def evaluate(self, x: np.ndarray) -> Outputs:
        margins = self.evaluate_margins(x)["margins"]
        return {
            "predicted": self.vote(margins),
            "probabilities": self.couple(margins),
            "margins": margins,
        }

    def evaluate_margins(self, x: np.ndarray) -> Outputs:
        """Compute margins per row and binary SVM, reusing kernels when gamma and vectors match."""
        x_scaled = self.scaler.apply(x)
        kernel_cache = {}
        margins = []
        for svm in self.machines:
            key = (svm.gamma, svm.vectors.tobytes())
            if key not in kernel_cache:
                kernel_cache[key] = rbf_kernel(x_scaled, svm.vectors, svm.gamma)
            margins.append(kernel_cache[key] @ svm.coefficients + svm.intercept)
        return {"margins": np.stack(margins, axis=1)}

    def vote(self, margins: np.ndarray) -> np.ndarray:
        """Return the class with the most pairwise votes, breaking ties by the lowest class."""
        low, high = self._class_positions()
        winners = np.where(margins > 0, low, high)
        votes = (winners[:, :, None] == np.arange(len(self.classes))).sum(axis=1)
        return np.array(self.classes, np.int32)[votes.argmax(axis=1)]

    def couple(self, margins: np.ndarray) -> np.ndarray:
        """Estimate class probabilities by pairwise coupling (Wu, Lin and Weng, 2004).

        With r_ij the probability of i against j, minimise the sum over all pairs of
        (r_ji * p_i - r_ij * p_j)**2 subject to sum(p) = 1, by solving one linear system per row.
        """
        a, b = np.array([(svm.sigmoid_a, svm.sigmoid_b) for svm in self.machines]).T
        low_class_probs = np.exp(-np.logaddexp(0, a * margins + b))
        low_class_probs = low_class_probs.clip(_MIN_PROBABILITY, 1 - _MIN_PROBABILITY)
        k = len(self.classes)
        system = np.zeros((len(margins), k + 1, k + 1))
        system[:, k, :k] = system[:, :k, k] = 1
        for low, high, prob in zip(
            *self._class_positions(), low_class_probs.T, strict=True
        ):
            system[:, low, low] += (1 - prob) ** 2
            system[:, high, high] += prob**2
            system[:, low, high] = system[:, high, low] = -prob * (1 - prob)
        return np.linalg.solve(system, np.eye(k + 1)[k])[:, :k].clip(0, 1)

    def margin_columns(self) -> list[Column]:
        """Expand the `margins` array into one column per binary SVM: margin_01, margin_02, etc."""
        return [
            expr(f"margins[{i}] AS margin_{svm.low_class}{svm.high_class}")
            for i, svm in enumerate(self.machines)
        ]

    def _class_positions(self) -> np.ndarray:
        pairs = [(svm.low_class, svm.high_class) for svm in self.machines]
        return np.searchsorted(self.classes, pairs).T

    @classmethod
    def load(
        cls, spark: SparkSession, model_dir: str, scaler: Scaler, classes: Sequence[int]
    ) -> "Svm":
        binary_svms = [
            BinarySvm(**row)._replace(
                vectors=np.reshape(row["vectors"], (-1, len(scaler.features))),
                coefficients=np.array(row["coefficients"]),
            )
            for row in read_model_table(spark, model_dir, _TABLE, "pair").to_pylist()
        ]
        if 2 * len(binary_svms) != len(classes) * (len(classes) - 1):
            raise ValueError(
                f"{_TABLE} in {model_dir} must hold one machine per pair of classes"
            )
        binary_svms.sort(key=lambda svm: (svm.low_class, svm.high_class))
        return cls(scaler, tuple(classes), tuple(binary_svms))

    def save(self, spark: SparkSession, model_dir: str) -> None:
        rows = [svm._replace(vectors=svm.vectors.tolist()) for svm in self.machines]
        write_model_table(spark, model_dir, _TABLE, rows)
