"""Test queries on small synthetic datasets against hand-calculated results."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pytest import approx

from kerbside.domain import LABEL
from kerbside.plans import (
    evaluation,
    preparation,
    register,
    requests,
    risk,
    saved_models,
)
from kerbside.runtime import session_settings
from kerbside.sources.tables import read_table
from tests.made_up_tables import (
    DEFAULT_CODES,
    START_TIME,
    body,
    make_request,
    write_dataset,
)


def make_accident(
    accident_id: int, label: int | None, district: str = "A", **overrides
) -> dict:
    """Build an accident row. The defaults (50 km/h, two vehicles) score 140 + 54 risk points."""
    return (
        {"accident_id": accident_id, "district": district, LABEL: label}
        | DEFAULT_CODES
        | overrides
    )


def entry(
    accident_id, actual, predicted, model="rf", probabilities=None, stage="test"
) -> dict:
    key = {"run_id": 1, "model": model, "stage": stage, "accident_id": accident_id}
    prediction = {
        "actual": actual,
        "predicted": predicted,
        "probabilities": probabilities,
    }
    return key | prediction | {"logged_at": START_TIME}


@pytest.fixture
def run(spark, small, tmp_path):
    """Return a query runner that maps each row's first `num_key_cols` values to the rest."""

    def run_query(query, num_key_cols: int, **tables) -> dict:
        rows = query(spark, write_dataset(tmp_path, small, **tables)).collect()
        return {
            row[0] if num_key_cols == 1 else row[:num_key_cols]: row[num_key_cols:]
            for row in rows
        }

    return run_query


def test_accident_decode(run):
    rows = [
        make_accident(1, 2, road_type=3, light_condition=1),
        make_accident(2, 5, speed_limit_kmh=60),
    ]
    result = run(register.accident_decode, 1, accidents=rows)
    decoded_features = (
        "14h",
        "50 km/h",
        "Fine",
        "One-way",
        "Dark, lit",
        "Two",
        "No",
        "Yes",
        "Dry",
    )
    assert result[1][:10] == (*decoded_features, "Fatal") and result[1][-2:] == (
        "FATAL",
        1,
    )
    assert result[2][:2] == ("14h", None) and result[2][9:] == (None,) * 5


def test_accident_domain_audit(run):
    speeds = [50, 50, 60, None]
    rows = [
        make_accident(n, 0, speed_limit_kmh=speed) for n, speed in enumerate(speeds)
    ]
    result = run(
        register.accident_domain_audit, 2, accidents=[*rows, make_accident(9, 3, "B")]
    )
    assert len(result) == 20
    assert result["A", "speed_limit_kmh"] == (1, 2, 1, 50, 60)
    assert result["B", LABEL] == (0, 0, 1, 3, 3)


def test_risk_cuts(run):
    # Risk scores are 54, 194, 334 ... 2714: four are below 540 and seven are below 990.
    rows = [make_accident(n, None, speed_limit_kmh=30 + 20 * n) for n in range(20)]
    result = run(risk.risk_cuts, 1, accidents=rows)
    assert result == {"Serious": (80, 2155, 80, 20), "Fatal": (95, 2575, 95, 35)}


def test_risk_term_breakdown(run):
    rows = [
        make_accident(1, 2, alcohol_involved=1),
        make_accident(2, 2),
        make_accident(3, 0, hour_of_day=5),
    ]
    result = run(risk.risk_term_breakdown, 2, accidents=rows)
    assert len(result) == 27
    assert result["Fatal", "alcohol_involved"] == approx((2, 0.9, 0.81))
    assert result["all", "alcohol_involved"] == approx((3, 0.6, 0.72))
    assert result["Slight", "hour_of_day"] == approx((1, 0.65, 0))
    assert result["all", "speed_limit_kmh"] == approx((3, 7 / 9, 0))


def test_rbf_gamma(run):
    # The 18 raw values sum to 136 and their squares to 5462; only the hour varies.
    rows = [make_accident(1, 0), make_accident(2, 1, hour_of_day=16)]
    result = run(preparation.rbf_gamma, 1, accidents=rows)
    variance = 5462 / 18 - (136 / 18) ** 2
    assert result == {
        "raw": approx((variance, 1 / (9 * variance))),
        "scaled": approx((1 / 9, 1)),
    }


def test_request_drift(run):
    training_rows = [
        make_accident(n, 0, weather_condition=code)
        for n, code in enumerate([0, 0, 0, 1])
    ]
    request_rows = [
        make_request(1, body()),
        *[make_request(2, body(weather="2"))] * 2,
        make_request(3, "{"),
    ]
    result = run(
        requests.request_drift, 2, accidents=training_rows, score_requests=request_rows
    )
    assert [result["weather_condition", code] for code in (0, 1, 2)] == [
        (3, 1, 0.75, 0.5, 0.5),
        (1, 0, 0.25, 0, 0.5),
        (0, 1, 0, 0.5, 0.5),
    ]
    assert result["hour_of_day", 14] == (4, 2, 1, 1, 0)


def test_frequent_scenarios(run):
    # The threshold is 0.5% of 400 valid requests, or two; duplicate rows count once.
    hours = [14] * 397 + [1, 1, 2]
    request_rows = [
        make_request(n, body(hour=str(hour))) for n, hour in enumerate(hours)
    ]
    result = run(
        requests.frequent_scenarios,
        1,
        score_requests=[*request_rows, request_rows[-1], make_request(-1, "")],
    )
    assert {hour: values[-1] for hour, values in result.items()} == {14: 397, 1: 2}


def test_model_agreement(run):
    cases = [(0, 0, 0), (0, 0, 1), (0, 0, 2), (1, 0, 1), (2, 0, 0), (2, 0, 1)]
    predictions = [
        entry(n, actual, nn, "nn") for n, (actual, nn, _) in enumerate(cases)
    ]
    predictions += [entry(n, actual, rf) for n, (actual, _, rf) in enumerate(cases)]
    predictions += [predictions[0], entry(9, 0, 0), entry(9, 0, 0, "nn", stage="cv")]
    result = run(evaluation.model_agreement, 3, eval_predictions=predictions)
    assert result == {(1, "nn", "rf"): (6, 2, 1, 2, 1, 2)}


def test_accuracy_by_feature(run):
    rows = [make_accident(n, 0, alcohol_involved=int(n < 3)) for n in range(4)]
    predictions = [
        entry(0, 2, 2),
        entry(1, 2, 0),
        entry(1, 2, 0),
        entry(2, 0, 1),
        entry(3, 1, 1),
    ]
    result = run(
        evaluation.accuracy_by_feature, 3, accidents=rows, eval_predictions=predictions
    )
    assert result["rf", "alcohol_involved", 1] == approx((3, 1 / 3, 1))
    assert result["rf", "alcohol_involved", 0] == (1, 1, 0)
    assert result["rf", "hour_of_day", 14] == (4, 0.5, 1)


def test_probability_calibration(run):
    predictions = [
        entry(1, 0, 0, "rf", [1.0, 0.0, 0.0]),
        entry(2, 1, 0, "rf", [0.9, 0.1, 0.0]),
    ]
    assert run(evaluation.probability_calibration, 3, eval_predictions=predictions) == {
        ("rf", 0, 9): (2, 0.95, 0.5),
        ("rf", 1, 0): (1, 0, 0),
        ("rf", 1, 1): (1, 0.1, 1),
        ("rf", 2, 0): (2, 0, 0),
    }


def test_class_ranking_quality(run):
    # For Slight, three of four positive/negative pairs rank correctly and one ties; precisions are 1 and 2 / 3.
    scores = [(0, 0.9), (0, 0.5), (1, 0.5), (1, 0.1)]
    predictions = [
        entry(n, actual, None, "rf", [p, 0.0, 0.0])
        for n, (actual, p) in enumerate(scores)
    ]
    assert run(
        evaluation.class_ranking_quality, 3, eval_predictions=predictions * 2
    ) == {
        (1, "rf", 0): approx((2, 2, 3.5 / 4, 5 / 6)),
        (1, "rf", 1): (2, 2, 0.5, 0.5),
        (1, "rf", 2): (0, 4, None, None),
    }


def test_what_if_scenarios(run, small):
    # Build a network with class odds of 2 : 1 : 1, or 2 : 1 : 5 when alcohol is involved.
    alcohol_spec = (
        pq.read_table(f"{small}/feature_specs.parquet")
        .sort_by("feature_no")
        .to_pylist()[6]
    )
    weights = np.zeros((9, 3))
    weights[6, 2] = np.log(5) * alcohol_spec["spread"]
    biases = [np.log(2), 0, np.log(5) * alcohol_spec["center"]]
    layer = {
        "layer_name": "only",
        "layer_no": 1,
        "weights": weights.tolist(),
        "biases": biases,
    }
    rows = [make_accident(1, None, alcohol_involved=1), make_accident(2, None)]
    result = run(
        saved_models.what_if_scenarios, 2, accidents=rows, network_layers=[layer]
    )
    assert result["A", "as_is"] == result["A", "belted"] == approx((2, 3 / 8, 7 / 8, 0))
    assert result["A", "sober"] == approx((2, 1 / 2, 1 / 2, 1))
