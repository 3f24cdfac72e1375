import json

import numpy as np
import pytest

from kerbside.domain import CLASSES
from kerbside.operators import documents, metrics
from kerbside.runtime import create_local_dataframe

# Confusion matrices, with actual classes as rows, and their accuracy, weighted precision and F1.
REFERENCE_METRICS = {
    "forest": ([[219, 42, 0], [27, 227, 16], [0, 13, 56]], (0.8367, 0.8389, 0.8373)),
    "svm": ([[226, 35, 0], [31, 224, 15], [0, 14, 55]], (0.8417, 0.8421, 0.8419)),
    "network": ([[233, 28, 0], [33, 231, 6], [0, 17, 52]], (0.86, 0.8608, 0.8596)),
}

FOREST_REPORT = """\
              precision    recall  f1-score   support

      Slight       0.89      0.84      0.86       261
     Serious       0.80      0.84      0.82       270
       Fatal       0.78      0.81      0.79        69

    accuracy                           0.84       600
   macro avg       0.82      0.83      0.83       600
weighted avg       0.84      0.84      0.84       600
"""


@pytest.fixture
def predictions(spark):
    rows = [
        (model, actual, predicted)
        for model, (matrix, _) in REFERENCE_METRICS.items()
        for (actual, predicted), count in np.ndenumerate(matrix)
        for _ in range(count)
    ]
    return create_local_dataframe(
        spark, rows, "model string, actual int, predicted int"
    )


def test_confusion_matrices_yield_reference_metrics(spark, predictions):
    fold_scores = create_local_dataframe(
        spark,
        [("svm", 0, 100, 0.5), ("svm", 3, 2, 1.0)],
        "model string, fold int, n_rows bigint, accuracy double",
    )
    scores = metrics.compute_class_scores(predictions, ["model"], CLASSES)
    comparison = metrics.compare_models(scores, fold_scores, ["model"])
    document = json.loads(
        documents.build_metrics_documents(comparison, []).first().document
    )
    assert document == {
        model: {
            "accuracy": accuracy,
            "cv_accuracy": 0.75 if model == "svm" else None,
            "f1": f1,
            "precision": precision,
            "recall": accuracy,
        }
        for model, (_, (accuracy, precision, f1)) in REFERENCE_METRICS.items()
    }


def test_class_with_no_predictions_scores_zero(spark):
    pairs = zip([0, 0, 1, 1, 2, 2], [0, 1, 1, 1, 0, 1], strict=True)
    predictions = create_local_dataframe(spark, pairs, "actual int, predicted int")
    scores = metrics.compute_class_scores(predictions, [], CLASSES)
    assert tuple(scores.filter("label = 2").select(*metrics.CLASS_METRICS).first()) == (
        0,
        0,
        0,
    )
    overall = (
        metrics.compute_overall_scores(scores, [])
        .select("accuracy", "precision", "f1")
        .first()
    )
    assert tuple(overall) == pytest.approx((1 / 2, 1 / 3, 7 / 18))
