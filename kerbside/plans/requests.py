"""Queries that parse, validate and profile the scoring request log."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.domain import ACCIDENTS, FEATURES
from kerbside.jobs.serving import divide_requests, read_partitioned_requests
from kerbside.operators import requests
from kerbside.operators.codes import features_outside_domain
from kerbside.runtime import prepare_session, scratch_folder
from kerbside.sources.tables import read_dictionary, read_table


def request_parse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each request into a model key and nine integer features, or report its first error."""
    return requests.parse_requests(_read_request_log(spark, sf_dir))


def request_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split the log into valid and rejected tables and return the rejects with their raw bodies."""
    output_dir = scratch_folder(spark, "requests")
    divide_requests(_read_request_log(spark, sf_dir), output_dir)
    return read_partitioned_requests(spark, output_dir, "rejects").drop("day")


def request_domain_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each valid request, list the features whose values are not in the data dictionary."""
    out_of_domain = features_outside_domain(read_dictionary(spark, sf_dir))
    flags_df = requests.get_valid_requests(
        _read_request_log(spark, sf_dir), derived=[out_of_domain.alias("outside")]
    )
    return flags_df.selectExpr("request_id", "outside = '' AS in_domain", "outside")


def distinct_scenarios(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct scenarios requested per model, to size a response cache."""
    valid_df = requests.get_valid_requests(
        _read_request_log(spark, sf_dir), ["received_at"]
    )
    return requests.estimate_distinct_scenarios(valid_df)


def frequent_scenarios(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the scenarios that each account for at least 0.5% of valid requests."""
    return requests.find_frequent_scenarios(
        requests.get_valid_requests(_read_request_log(spark, sf_dir)), one_in=200
    )


def request_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure feature drift between the training data and valid requests."""
    training_df = ACCIDENTS.usable(read_table(spark, sf_dir, "accidents"))
    requests_df = requests.get_valid_requests(_read_request_log(spark, sf_dir))
    return requests.compute_feature_drift(training_df, requests_df, FEATURES)


def _read_request_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(prepare_session(spark), sf_dir, "score_requests")
