"""JSON serialization of fitted text models, so a model can be trained once and reused.

A file contains the model type and only numbers and strings. Loading never executes code from it.
"""

from dataclasses import fields, is_dataclass

import numpy as np
from pyspark.sql import SparkSession

from kerbside.llm.additive_model import AdditiveModel, Term
from kerbside.llm.crf import Crf
from kerbside.llm.language import LandmarkKernel, LanguageModel
from kerbside.llm.quality import QualityModel
from kerbside.llm.toxicity import ScoreCurve, ToxicityModel
from kerbside.llm.transcripts import TranscriptModel
from kerbside.sources import files

Model = LanguageModel | QualityModel | ToxicityModel | TranscriptModel

# Bump whenever a feature change would alter the meaning of previously saved parameters.
FORMAT_VERSION = 1

_COMPONENT_TYPES = (AdditiveModel, Crf, LandmarkKernel, ScoreCurve, Term)
_TYPES_BY_NAME = {cls.__name__: cls for cls in (*Model.__args__, *_COMPONENT_TYPES)}


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Write the model to a new file on any file system that Spark can access."""
    files.write_json(spark, path, {"format": FORMAT_VERSION, "model": _to_json(model)})


def load_model(spark: SparkSession, path: str) -> Model:
    """Load the model saved at `path`. Its predictions match the original model's exactly."""
    payload = files.read_json(spark, path)
    if payload.get("format") != FORMAT_VERSION:
        raise ValueError(f"{path} is not a text model of format {FORMAT_VERSION}")
    return _from_json(payload["model"])


def _to_json(value):
    if is_dataclass(value):
        attrs = {
            field.name: _to_json(getattr(value, field.name)) for field in fields(value)
        }
        return {"kind": type(value).__name__, "fields": attrs}
    if isinstance(value, np.ndarray):
        return {"array": value.tolist(), "type": value.dtype.name}
    if isinstance(value, dict):
        return {"table": {key: _to_json(entry) for key, entry in value.items()}}
    if isinstance(value, list | tuple):
        return list(map(_to_json, value))
    return value


def _from_json(value):
    match value:
        case {"kind": kind, "fields": attrs} if kind in _TYPES_BY_NAME:
            return _TYPES_BY_NAME[kind](
                **{name: _from_json(attr) for name, attr in attrs.items()}
            )
        case {"array": entries, "type": dtype}:
            return np.array(entries, dtype)
        case {"table": entries}:
            return {key: _from_json(entry) for key, entry in entries.items()}
        case dict():
            raise ValueError(f"a model has no part of the kind {value.get('kind')}")
        case list():
            return tuple(map(_from_json, value))
    return value
