"""Fitted neural network with ReLU layers and a softmax output, persisted to `network_layers`."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import SparkSession

from kerbside.models.inference import Classifier, Outputs
from kerbside.models.scaler import Scaler
from kerbside.models.storage import read_model_table, write_model_table

_TABLE = "network_layers"

# One (weights, biases) pair per layer, where weights[i, j] connects input i to output j.
Layers = list[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True, eq=False)
class Network(Classifier):
    """Multilayer perceptron with layer `widths` (input to output) and a flat `parameters` vector."""

    scaler: Scaler
    classes: tuple[int, ...]
    widths: tuple[int, ...]
    parameters: np.ndarray

    @property
    def features(self) -> tuple[str, ...]:
        return self.scaler.features

    def evaluate(self, x: np.ndarray) -> Outputs:
        layers = unflatten_layers(self.parameters, self.widths)
        return self._most_probable(np.exp(forward(layers, self.scaler.apply(x))[-1]))

    @classmethod
    def load(
        cls, spark: SparkSession, model_dir: str, scaler: Scaler, classes: Sequence[int]
    ) -> "Network":
        rows = read_model_table(spark, model_dir, _TABLE, "layer_no").to_pylist()
        widths = (len(scaler.features), *(len(row["biases"]) for row in rows))
        shapes = [np.shape(row["weights"]) for row in rows]
        if shapes != list(pairwise(widths)) or widths[-1] != len(classes):
            raise ValueError(
                f"the {_TABLE} in {model_dir} do not fit the features and classes"
            )
        flat_arrays = [
            np.ravel(row[name]) for row in rows for name in ("weights", "biases")
        ]
        return cls(scaler, tuple(classes), widths, np.concatenate(flat_arrays))

    def save(self, spark: SparkSession, model_dir: str) -> None:
        layers = unflatten_layers(self.parameters, self.widths)
        names = [f"hidden_{layer_no}" for layer_no in range(1, len(layers))] + [
            "output"
        ]
        rows = [
            (names[i], i + 1, weights.tolist(), biases.tolist())
            for i, (weights, biases) in enumerate(layers)
        ]
        write_model_table(spark, model_dir, _TABLE, rows)


def unflatten_layers(parameters: np.ndarray, widths: Sequence[int]) -> Layers:
    """Split a flat parameter vector into per-layer views. Writing to them modifies the vector."""
    layers, start = [], 0
    for n_in, n_out in pairwise(widths):
        layer = parameters[start : start + (n_in + 1) * n_out].reshape(n_in + 1, n_out)
        layers.append((layer[:-1], layer[-1]))
        start += layer.size
    return layers


def weight_mask(widths: Sequence[int]) -> np.ndarray:
    """Return a mask over the flat parameter vector: true for weights, false for biases."""
    return np.concatenate(
        [
            np.arange((n_in + 1) * n_out) < n_in * n_out
            for n_in, n_out in pairwise(widths)
        ]
    )


def forward(layers: Layers, x_scaled: np.ndarray) -> list[np.ndarray]:
    """Run a forward pass and return each layer's input, then the class log-probabilities."""
    activations = [x_scaled]
    for weights, biases in layers[:-1]:
        activations.append(np.maximum(activations[-1] @ weights + biases, 0))
    logits = activations[-1] @ layers[-1][0] + layers[-1][1]
    logits -= logits.max(axis=1, keepdims=True)
    return [*activations, logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))]


def backward(
    layers: Layers,
    activations: list[np.ndarray],
    labels: np.ndarray,
    sample_weight: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Return the weighted cross-entropy sum and its flat gradient, given `forward`'s output."""
    *inputs, log_probabilities = activations
    label_indices = (np.arange(len(labels)), labels)
    error = np.exp(log_probabilities)
    error[label_indices] -= 1
    error *= sample_weight[:, None]
    gradient = []
    for i in reversed(range(len(layers))):
        gradient = [(inputs[i].T @ error).ravel(), error.sum(axis=0), *gradient]
        if i:
            error = (error @ layers[i][0].T) * (inputs[i] > 0)
    return -float(sample_weight @ log_probabilities[label_indices]), np.concatenate(
        gradient
    )
