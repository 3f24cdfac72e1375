"""Model serving queries that score the logged requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, from_json

from kerbside.domain import ACCIDENTS, FEATURES
from kerbside.functions.numbers import probability_columns
from kerbside.jobs import serving
from kerbside.jobs.training import train_bundle
from kerbside.models.bundle import Bundle
from kerbside.models.inference import predict_classes
from kerbside.operators.requests import parse_requests, get_valid_requests
from kerbside.operators.rows import count_rows
from kerbside.runtime import prepare_session, scratch_folder
from kerbside.sources.tables import read_table


def request_scoring_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each request with the saved model it names; return class, percentages and advice."""
    output_dir = scratch_folder(spark, "answers")
    return serving.score_requests(
        spark, _read_request_log(spark, sf_dir), sf_dir, sf_dir, output_dir
    )


def response_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each request's JSON response, then read it back and extract the main fields."""
    output_dir = scratch_folder(spark, "responses")
    responses_path = serving.write_responses(
        spark, _read_request_log(spark, sf_dir), sf_dir, sf_dir, output_dir
    )
    schema = """error string, severity string, algo struct<key: string>,
               probabilities struct<Fatal: double>"""
    return (
        serving.read_responses(spark, responses_path)
        .withColumn("document", from_json("response", schema))
        .selectExpr(
            "request_id",
            "status",
            "response",
            "array_join(sort_array(json_object_keys(response)), ',') AS top_keys",
            "document.error",
            "document.severity",
            "document.algo.key AS algo_key",
            "document.probabilities.Fatal AS pct_fatal",
        )
    )


def shadow_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count requests by requested model and each saved model's prediction to measure agreement."""
    models = Bundle.from_tables(spark, sf_dir).models
    scenario_counts_df = count_rows(
        get_valid_requests(_read_request_log(spark, sf_dir)), ["model", *FEATURES]
    )
    class_cols = (
        expr(f"classes[{index}] AS {model_key}_class")
        for index, model_key in enumerate(models)
    )
    return (
        scenario_counts_df.withColumn("classes", predict_classes(list(models.values())))
        .groupBy("model", *class_cols)
        .agg(F.sum("n_rows").alias("requests"))
    )


def train_then_serve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train, save and reload a model bundle, then use it to score each request."""
    accidents_df = read_table(spark, sf_dir, "accidents")
    bundle_path = train_bundle(
        accidents_df, ACCIDENTS, scratch_folder(spark, "bundles")
    )
    scored_df = Bundle.load(spark, bundle_path).answer(
        parse_requests(_read_request_log(spark, sf_dir))
    )
    return scored_df.select(
        "request_id",
        "error",
        "model",
        "severity_index",
        *probability_columns("probabilities", ACCIDENTS.class_names),
    )


def _read_request_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(prepare_session(spark), sf_dir, "score_requests")
