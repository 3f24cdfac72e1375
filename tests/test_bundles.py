"""Tests that saved bundles are self-describing and are promoted only when they score better."""

import json
import shutil
from dataclasses import dataclass, replace
from pathlib import Path

import numpy as np
import pytest

from kerbside.domain import ACCIDENTS, MODEL_NAMES
from kerbside.jobs.promotion import retrain_and_promote
from kerbside.models.bundle import Bundle
from kerbside.models.inference import Classifier
from kerbside.models.selection import classify
from kerbside.sources import files
from kerbside.sources.tables import read_table
from kerbside.sources.versions import Versions


@dataclass(frozen=True)
class ConstantModel(Classifier):
    """A user-defined classifier that predicts a fixed class and acts as its own estimator."""

    features: tuple[str, ...]
    classes: tuple[int, ...]
    class_no: int

    def fit(self, data):
        return self

    def evaluate(self, x):
        return self._most_probable(
            np.eye(len(self.classes))[np.full(len(x), self.class_no)]
        )

    def save(self, spark, model_dir):
        files.write_json(spark, f"{model_dir}/answer.json", {"class_no": self.class_no})

    @classmethod
    def load(cls, spark, model_dir, scaler, classes):
        params = files.read_json(spark, f"{model_dir}/answer.json")
        return cls(scaler.features, tuple(classes), params["class_no"])


def make_constant_models(class_no: int) -> dict[str, ConstantModel]:
    return dict.fromkeys(
        MODEL_NAMES, ConstantModel(ACCIDENTS.features, ACCIDENTS.classes, class_no)
    )


def test_promotes_only_better_bundle_and_keeps_current_on_failure(
    spark, small, tmp_path, monkeypatch
):
    accidents = read_table(spark, small, "accidents")
    store = Versions(spark, str(tmp_path))

    def run_promotion(champion: Bundle, class_no: int) -> tuple[bool, Bundle]:
        retrain_and_promote(
            accidents, ACCIDENTS, champion, store.folder, make_constant_models(class_no)
        )
        decision = json.loads(Path(store.current(), "decision.json").read_text())
        assert set(decision["accuracy"]["saved"]) == set(decision["accuracy"]["new"])
        return decision["promoted"], Bundle.load(spark, store.current())

    baseline = Bundle(Bundle.load(spark, small).scaler, make_constant_models(1))
    assert run_promotion(baseline, 2) == run_promotion(baseline, 1) == (False, baseline)
    promoted, served = run_promotion(baseline, 0)
    assert (
        promoted
        and served.models == make_constant_models(0)
        and served.scaler != baseline.scaler
    )

    monkeypatch.setattr(ConstantModel, "save", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        run_promotion(baseline, 2)
    assert Bundle.load(spark, store.current()) == served
