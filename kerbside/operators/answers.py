"""Build client responses from scored requests."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, to_json, when

from kerbside.domain import ACCIDENTS
from kerbside.functions.numbers import probability_percent
from kerbside.operators.codes import with_class_details, with_details

# Maps each class name to its percentage column.
PERCENT_COLUMNS = {name: f"pct_{name.lower()}" for name in ACCIDENTS.class_names}

# Maps each key under `algo` in a response to its model catalog column.
_ALGO_KEYS = {
    "name": "model_name",
    "type": "model_type",
    "key": "settings",
    "note": "note",
}


def describe_answers(scored_df: DataFrame, classes_df: DataFrame) -> DataFrame:
    """Add class details, and class probabilities as percentages that may not sum to 100."""
    percentages = {
        column: probability_percent(col("probabilities")[i])
        for i, column in enumerate(PERCENT_COLUMNS.values())
    }
    return with_class_details(scored_df, classes_df).withColumns(percentages)


def with_model_details(predictions_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Enrich each prediction with the catalog metadata for its `model`."""
    return with_details(predictions_df, catalog_df, "model")


def build_responses(predictions_df: DataFrame) -> DataFrame:
    """Return (request_id, status, response) with a nested JSON prediction or just the error."""
    payload = struct(
        "severity",
        "severity_index",
        "color",
        struct(*(col(name).alias(key) for key, name in _ALGO_KEYS.items())).alias(
            "algo"
        ),
        struct(*(col(name).alias(key) for key, name in PERCENT_COLUMNS.items())).alias(
            "probabilities"
        ),
    )
    has_error = col("error").isNotNull()
    return predictions_df.select(
        "request_id",
        when(has_error, 400).otherwise(200).alias("status"),
        when(has_error, to_json(struct("error")))
        .otherwise(to_json(payload))
        .alias("response"),
    )
