"""The RBF kernel exp(-gamma * squared distance) and an explicit feature map approximating it.

An exact kernel method compares every pair of rows. The Nystroem map (Williams and Seeger, 2001)
compares each row with a fixed number of landmarks instead, so its cost is linear in the row count.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode

from kerbside.functions.literals import nested_literal
from kerbside.models.inference import Outputs, with_fixed_batch_size, score_memoized
from kerbside.models.scaler import Scaler
from kerbside.models.storage import read_model_table, write_model_table

_TABLE = "kernel_map"

# Components with an eigenvalue below this fraction of the largest are dropped as noise.
_MIN_EIGENVALUE_SHARE = 1e-6


def rbf_kernel(x: np.ndarray, vectors: np.ndarray, gamma: float) -> np.ndarray:
    """Compute the RBF kernel matrix between the rows of `x` and `vectors`."""
    exponent = x @ (2 * gamma * vectors.T)
    exponent -= gamma * (x**2).sum(axis=1, keepdims=True)
    exponent -= gamma * (vectors**2).sum(axis=1)
    return np.exp(np.minimum(exponent, 0, out=exponent), out=exponent)


def kernel_values(
    df: DataFrame, scaler: Scaler, landmarks: list[list[float]], gamma: float
) -> DataFrame:
    """Pair each row with each unscaled landmark, adding `landmark_no` (1-based) and `kernel`."""
    distance_sql = " + ".join(
        f"pow(({feature} - landmark[{i}]) / {scale!r}D, 2)"
        for i, (feature, scale) in enumerate(
            zip(scaler.features, scaler.spread, strict=True)
        )
    )
    exploded_landmarks = posexplode(
        nested_literal(landmarks, "array<array<double>>")
    ).alias("position", "landmark")
    return df.select("*", exploded_landmarks).selectExpr(
        *df.columns,
        "position + 1 AS landmark_no",
        f"exp(-{gamma!r}D * ({distance_sql})) AS kernel",
    )


@dataclass(frozen=True, eq=False)
class KernelMap:
    """Maps rows to vectors whose dot products approximate the kernel of their scaled features."""

    scaler: Scaler
    gamma: float
    landmarks: np.ndarray
    projection: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, scaler: Scaler, gamma: float) -> "KernelMap":
        """Use an unscaled sample's distinct rows as landmarks, or the scaler's centre if empty."""
        distinct = (
            np.unique(sample, axis=0) if len(sample) else np.array([scaler.center])
        )
        landmarks = scaler.apply(distinct)
        eigenvalues, eigenvectors = np.linalg.eigh(
            rbf_kernel(landmarks, landmarks, gamma)
        )
        mask = eigenvalues > _MIN_EIGENVALUE_SHARE * eigenvalues.max()
        return cls(
            scaler, gamma, landmarks, eigenvectors[:, mask] / np.sqrt(eigenvalues[mask])
        )

    def similarities(self, x: np.ndarray) -> np.ndarray:
        """Scale `x` and compute its kernel matrix against the landmarks."""
        return rbf_kernel(self.scaler.apply(x), self.landmarks, self.gamma)

    def evaluate(self, x: np.ndarray) -> Outputs:
        return {"mapped": self.similarities(x) @ self.projection}

    def transform(self, df: DataFrame) -> DataFrame:
        """Add each row's Nystroem feature vector as column `mapped`.

        The vectors are large and cheap to compute, so they are not cached across chunks.
        """
        evaluate = with_fixed_batch_size(self.evaluate)
        output_fields = "mapped: array<double>"
        outputs = score_memoized(
            evaluate, self.scaler.features, output_fields, max_memo_bytes=0
        )
        return df.withColumn("mapped", outputs["mapped"])

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "KernelMap":
        table = read_model_table(spark, model_dir, _TABLE, "landmark_no").to_pydict()
        landmarks = np.array(table["landmark"])
        projection = np.array(table["projection"])
        return cls(
            Scaler.load(spark, model_dir), table["gamma"][0], landmarks, projection
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        pairs = zip(self.landmarks.tolist(), self.projection.tolist(), strict=True)
        rows = [
            (landmark_no, self.gamma, *pair)
            for landmark_no, pair in enumerate(pairs, 1)
        ]
        write_model_table(spark, model_dir, _TABLE, rows)
        self.scaler.save(spark, model_dir)
