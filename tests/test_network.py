import numpy as np
import pytest

from kerbside.domain import CLASSES
from kerbside.models.network import (
    Network,
    unflatten_layers,
    backward,
    forward,
    weight_mask,
)
from kerbside.models.scaler import Scaler
from kerbside.operators.sampling import stratified_split, build_validation_role_column
from kerbside.plans import saved_models
from kerbside.sources.tables import read_table


def load(spark, model_dir, scaler_dir=None):
    return Network.load(
        spark, model_dir, Scaler.load(spark, scaler_dir or model_dir), CLASSES
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    layer_sizes = (3, 5, 4, 3)
    parameters = rng.normal(size=len(weight_mask(layer_sizes)))
    x = rng.normal(size=(7, 3))
    labels = rng.integers(3, size=7)
    sample_weights = rng.uniform(1, 9, size=7)

    def loss_and_gradient(flat_params):
        layers = unflatten_layers(flat_params, layer_sizes)
        return backward(layers, forward(layers, x), labels, sample_weights)

    numerical_gradient = [
        (
            loss_and_gradient(parameters + delta)[0]
            - loss_and_gradient(parameters - delta)[0]
        )
        / 2e-6
        for delta in 1e-6 * np.eye(len(parameters))
    ]
    np.testing.assert_allclose(
        loss_and_gradient(parameters)[1], numerical_gradient, rtol=1e-5, atol=1e-6
    )


def test_fine_tuning_on_empty_input_runs_no_steps(spark, empty):
    assert saved_models.network_fine_tune(spark, empty).isEmpty()
