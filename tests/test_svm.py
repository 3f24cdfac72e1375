from dataclasses import replace

import numpy as np
import pytest

from kerbside.domain import ACCIDENTS, CLASSES
from kerbside.jobs.upkeep import recalibrate_svm
from kerbside.models.scaler import Scaler
from kerbside.models.svm import Svm
from kerbside.runtime import create_local_dataframe
from kerbside.sources.tables import read_table
from kerbside.sources.versions import Versions
from tests.made_up_tables import make_accident


def kernel(x, gamma):
    return np.exp(-gamma * ((x[:, None] - x[None]) ** 2).sum(axis=2))


def compute_exact_margins(gram, sign, cost):
    """Compute exact kernel SVM margins by solving the dual with sequential minimal optimisation."""
    lower = np.minimum(0, sign * cost)
    upper = np.maximum(0, sign * cost)
    coefficients = np.zeros(len(sign))
    while True:
        gradient = sign - gram @ coefficients
        i_up = np.where(coefficients < upper - 1e-12, gradient, -np.inf).argmax()
        i_down = np.where(coefficients > lower + 1e-12, gradient, np.inf).argmin()
        if gradient[i_up] - gradient[i_down] < 1e-6:
            return gram @ coefficients + gradient[i_up]
        unclipped_step = (gradient[i_up] - gradient[i_down]) / max(
            2 - 2 * gram[i_up, i_down], 1e-12
        )
        step = min(
            unclipped_step,
            upper[i_up] - coefficients[i_up],
            coefficients[i_down] - lower[i_down],
        )
        coefficients[[i_up, i_down]] += step, -step


@pytest.fixture(scope="module")
def saved(spark, small):
    return Svm.load(spark, small, Scaler.load(spark, small), CLASSES)


def test_vote_picks_higher_class_at_zero_margin_and_lowest_on_tie(saved):
    margins = np.array([[1, 1, 1], [-1, 1, 1], [0, 0, 0], [1, -1, 1], [-1, 1, -1]])
    assert saved.vote(margins).tolist() == [0, 1, 2, 0, 0]


def test_pairwise_coupling_recovers_class_probabilities(saved):
    p = np.array([[0.7, 0.2, 0.1], [0.01, 0.01, 0.98]])
    logistic_machines = tuple(
        machine._replace(sigmoid_a=-1, sigmoid_b=0) for machine in saved.machines
    )
    log_odds = np.log(p[:, [0, 0, 1]] / p[:, [1, 2, 2]])
    np.testing.assert_allclose(
        replace(saved, machines=logistic_machines).couple(log_odds), p
    )


def test_recalibration_keeps_existing_sigmoid_when_fit_fails(
    spark, table, saved, tmp_path
):
    rows = [
        make_accident(1, 0),
        make_accident(2, 1),
        make_accident(3, 1),
        make_accident(4, 2, speed_limit_kmh=120),
    ]
    fits = recalibrate_svm(
        table("accidents", rows), ACCIDENTS, saved, str(tmp_path)
    ).collect()
    assert [fit.loss is None for fit in fits] == [True, False, False]
    published_svm = Svm.load(
        spark, Versions(spark, str(tmp_path)).current(), saved.scaler, CLASSES
    )
    expected_slopes = [
        saved.machines[0].sigmoid_a,
        fits[1].sigmoid_a,
        fits[2].sigmoid_a,
    ]
    assert [machine.sigmoid_a for machine in published_svm.machines] == expected_slopes
    np.testing.assert_array_equal(
        published_svm.machines[2].vectors, saved.machines[2].vectors
    )

    fits = recalibrate_svm(
        table("accidents", rows[:1]), ACCIDENTS, saved, str(tmp_path)
    ).collect()
    assert [fit[1:4] for fit in fits] == [(1, 0, None), (1, 0, None), (0, 0, None)]
