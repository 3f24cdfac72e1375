"""Parse JSON scoring requests into typed features and summarise request traffic."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    to_date,
    xxhash64,
)

from kerbside.domain import DEFAULT_MODEL, FEATURES, MODEL_NAMES, REQUEST_KEYS
from kerbside.functions.json_values import json_integer, json_field, parse_integer
from kerbside.functions.numbers import safe_divide
from kerbside.operators.json_objects import with_json_object, with_json_string_fields
from kerbside.operators.rows import (
    unpivot_features,
    count_rows,
    block_filter_pushdown,
    deduplicate_by_key,
)
from kerbside.runtime import checkpoint_dataframe

# 2**14 HyperLogLog registers give a standard error of about 0.8 % on distinct counts.
_SKETCH_BITS = 14


def validate_requests(
    requests_df: DataFrame,
    request_keys: Mapping[str, str] = REQUEST_KEYS,
    models: Sequence[str] = tuple(MODEL_NAMES),
) -> DataFrame:
    """Add `error`, `model` and one integer column per feature, parsed from the JSON in `body`.

    `error` is the first failure: 'bad_json', then 'missing_field:KEY' or 'bad_value:KEY' in
    feature order, then 'unknown_model'. Invalid requests have a null model and null features.
    Values outside the data dictionary are accepted. Supports streaming DataFrames.
    """
    parsed_df = with_json_string_fields(
        requests_df, "body", "texts", [*request_keys.values(), "model"]
    ).selectExpr(
        *requests_df.columns,
        "texts.model",
        *(
            f"{parse_integer(f'texts.{key}')} AS {name}"
            for name, key in request_keys.items()
        ),
    )
    # Nearly all requests use plain digits for every value. Only the rest need a second, typed parse.
    has_null_feature = " OR ".join(f"{name} IS NULL" for name in request_keys)
    needs_typed_parse = (
        f"{has_null_feature} OR model IS NULL AND contains(body, 'null')"
    )
    flagged_df = block_filter_pushdown(parsed_df, ["model", *request_keys]).selectExpr(
        "*",
        f"{needs_typed_parse} AS is_unusual",
        f"if({needs_typed_parse}, body, NULL) AS unusual_body",
    )
    feature_exprs = {
        name: expr(f"coalesce({name}, {json_integer(json_field('document', key))})")
        for name, key in request_keys.items()
    }
    model_sql = f"coalesce(model, if({json_field('document', 'model')} IS NULL, '{DEFAULT_MODEL}', ''))"
    field_error_clauses = (
        f"""WHEN {name} IS NULL THEN
                if({json_field("document", key)} IS NULL, 'missing_field:{key}', 'bad_value:{key}')"""
        for name, key in request_keys.items()
    )
    error_sql = f"""
        CASE WHEN is_unusual AND document IS NULL THEN 'bad_json'
             {" ".join(field_error_clauses)}
             WHEN model NOT IN ({", ".join(map(repr, models))}) THEN 'unknown_model' END"""
    validated_df = (
        with_json_object(flagged_df, "unusual_body", "document")
        .withColumns(feature_exprs | {"model": expr(model_sql)})
        .withColumn("error", expr(error_sql))
        .selectExpr(
            *requests_df.columns,
            "error",
            *(
                f"if(error IS NULL, {name}, NULL) AS {name}"
                for name in ("model", *request_keys)
            ),
        )
    )
    return block_filter_pushdown(validated_df, ["error", "model", *request_keys])


def parse_requests(
    requests_df: DataFrame,
    passthrough_cols: Sequence[str] = (),
    drop_copies: bool = True,
) -> DataFrame:
    """Return one row per `request_id` with `passthrough_cols`, `error`, `model` and the features.

    Deduplicating first means a repeated request is parsed only once, and the shuffle balances the
    parsing across tasks. If `drop_copies` is false, every row is returned and there is no shuffle.
    """
    df = requests_df.select(*dict.fromkeys(["request_id", *passthrough_cols, "body"]))
    if drop_copies:
        df = deduplicate_by_key(df, ["request_id"])
    validated_df = validate_requests(df).withColumn(
        "body", expr("if(error IS NULL, NULL, body)")
    )
    return validated_df.select(
        "request_id", *passthrough_cols, "error", "model", *FEATURES
    )


def get_valid_requests(
    requests_df: DataFrame,
    passthrough_cols: Sequence[str] = (),
    derived: Sequence[Column] = (),
) -> DataFrame:
    """Return the deduplicated requests that pass validation.

    If given, `derived` columns are computed from the model and features and replace them.
    Deduplication then runs after parsing, so those columns are shuffled instead of the request
    bodies. A hash of the body still distinguishes different requests that share an id.
    """
    if not derived:
        return (
            parse_requests(requests_df, passthrough_cols)
            .filter("error IS NULL")
            .drop("error")
        )
    hashed_df = requests_df.withColumn("body_hash", xxhash64("body"))
    cols_with_hash = [*passthrough_cols, "body_hash"]
    valid_df = parse_requests(hashed_df, cols_with_hash, drop_copies=False).filter(
        "error IS NULL"
    )
    deduplicated_df = deduplicate_by_key(
        valid_df.select("request_id", *cols_with_hash, *derived), ["request_id"]
    )
    return deduplicated_df.drop("body_hash")


def estimate_distinct_scenarios(valid_df: DataFrame) -> DataFrame:
    """Count requests and estimate distinct scenarios per model, for each day and for 'all' days.

    The daily HyperLogLog sketches are merged for the total, so the requests are read once.
    """
    daily_df = valid_df.groupBy("model", to_date("received_at").alias("day")).agg(
        count("*").alias("requests"),
        hll_sketch_agg(xxhash64(*FEATURES), _SKETCH_BITS).alias("sketch"),
    )
    return (
        daily_df.withColumn("period", expr("explode(array(string(day), 'all'))"))
        .groupBy("model", "period")
        .agg(
            F.sum("requests").alias("requests"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("scenarios"),
        )
    )


def find_frequent_scenarios(valid_df: DataFrame, one_in: int) -> DataFrame:
    """Return scenarios that account for at least 1 / `one_in` of requests, with exact counts."""
    counts_df = count_rows(valid_df, FEATURES)
    total = counts_df.agg(F.sum("n_rows")).scalar()
    return counts_df.filter(col("n_rows") * one_in >= total).withColumnRenamed(
        "n_rows", "requests"
    )


def compute_feature_drift(
    training_df: DataFrame, requests_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute each code's share in both data sets and the total variation distance per feature.

    Request codes have unbounded cardinality, so a feature's codes are never collected in one
    task. Instead, the totals (one row per feature) are joined back to the per-code counts.
    """
    combined_df = training_df.selectExpr(*features, "true AS is_training").unionByName(
        requests_df.selectExpr(*features, "false AS is_training")
    )
    counts_df = checkpoint_dataframe(
        unpivot_features(combined_df, features, ["is_training"])
        .groupBy("feature", "code")
        .agg(
            expr("count_if(is_training) AS training_rows"),
            expr("count_if(NOT is_training) AS request_rows"),
        )
    )
    totals_df = counts_df.groupBy("feature").agg(
        F.sum("training_rows").alias("all_training"),
        F.sum("request_rows").alias("all_requests"),
    )
    shares_df = counts_df.join(broadcast(totals_df), "feature").select(
        *counts_df.columns,
        safe_divide("training_rows", "all_training").alias("training_share"),
        safe_divide("request_rows", "all_requests").alias("request_share"),
    )
    distances_df = shares_df.groupBy("feature").agg(
        expr("sum(abs(training_share - request_share)) / 2 AS feature_distance")
    )
    return shares_df.join(broadcast(distances_df), "feature")
