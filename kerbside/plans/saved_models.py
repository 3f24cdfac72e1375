"""Queries that apply the saved random forest, SVM and neural network to the accident register."""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, exp, expr, to_date, trunc

from kerbside.domain import ACCIDENTS, CLASSES, FATAL, FEATURES, SERIOUS
from kerbside.functions.numbers import probability_columns, top_class
from kerbside.jobs.evaluation import publish_charts
from kerbside.jobs.upkeep import fine_tune_network, recalibrate_svm
from kerbside.models.bundle import Bundle
from kerbside.models.forest import Forest
from kerbside.models.network import Network
from kerbside.models.permutation import permutation_importances
from kerbside.models.scaler import Scaler
from kerbside.models.selection import count_predictions
from kerbside.models.svm import Svm
from kerbside.models.training_set import TrainingSet
from kerbside.models.what_if import compute_expected_outcomes
from kerbside.operators.charts import rank_feature_importances
from kerbside.operators.metrics import compute_class_scores, compute_overall_scores
from kerbside.runtime import scratch_folder
from kerbside.sources.tables import read_repartitioned, read_table

SAFETY_SCENARIOS = {
    "as_is": {},
    "belted": {"seatbelt_worn": np.ones_like},
    "sober": {"alcohol_involved": np.zeros_like},
    "slower": {"speed_limit_kmh": partial(np.minimum, 70)},
}


def forest_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each complete accident's class and probabilities with the saved forest."""
    scored_df = Forest.load(spark, sf_dir, FEATURES, CLASSES).transform(
        _read_complete_accidents(spark, sf_dir)
    )
    return scored_df.select("accident_id", "predicted", *_class_probability_columns())


def svm_vote(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the saved SVM's one-vs-one margins and voted class for each complete accident."""
    svm = _load_svm(spark, sf_dir)
    return svm.transform(_read_complete_accidents(spark, sf_dir)).select(
        "accident_id", *svm.margin_columns(), "predicted"
    )


def svm_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the saved SVM's class probabilities, voted class and most probable class."""
    scored_df = _load_svm(spark, sf_dir).transform(
        _read_complete_accidents(spark, sf_dir)
    )
    most_probable_class = top_class(col("probabilities")).alias("top_class")
    return scored_df.select(
        "accident_id", "predicted", most_probable_class, *_class_probability_columns()
    )


def network_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each complete accident's class and probabilities with the saved network."""
    scored_df = _load_network(spark, sf_dir).transform(
        _read_complete_accidents(spark, sf_dir)
    )
    return scored_df.select("accident_id", "predicted", *_class_probability_columns())


def what_if_scenarios(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate serious and fatal counts by district and safety scenario with the saved network."""
    accidents_df = ACCIDENTS.complete(read_table(spark, sf_dir, "accidents"))
    network = _load_network(spark, sf_dir)
    return compute_expected_outcomes(
        accidents_df, network, SAFETY_SCENARIOS, ["district"]
    ).selectExpr(
        "district",
        "scenario",
        "n_rows",
        f"expected[{SERIOUS}] AS expected_serious",
        f"expected[{FATAL}] AS expected_fatal",
        "lowered",
    )


def saved_forest_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the saved forest's feature importances, computed on the current register."""
    training_set = TrainingSet(read_table(spark, sf_dir, "accidents"), ACCIDENTS)
    importances = Forest.load(spark, sf_dir, FEATURES, CLASSES).importances_on(
        training_set
    )
    return rank_feature_importances(spark, importances).drop("feature_no")


def permutation_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each saved model's drop in accuracy when one feature is permuted across rows."""
    accidents_df = read_table(spark, sf_dir, "accidents")
    bundle = Bundle.from_tables(spark, sf_dir)
    return permutation_importances(accidents_df, ACCIDENTS, bundle.models)


def saved_models_monthly_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each saved model's monthly accuracy, F1 and Fatal recall to guide retraining."""
    month_start = trunc(to_date("occurred_at"), "month")
    accidents_df = read_table(spark, sf_dir, "accidents").withColumn(
        "month_start", month_start
    )
    models = Bundle.from_tables(spark, sf_dir).models
    confusion_df = count_predictions(accidents_df, ACCIDENTS, models, ["month_start"])
    group_cols = ["model", "month_start"]
    fatal_recall = expr(f"max(if(label = {FATAL}, recall, NULL)) AS fatal_recall")
    scores_df = compute_overall_scores(
        compute_class_scores(confusion_df, group_cols, CLASSES, "n_rows"),
        group_cols,
        fatal_recall,
    )
    return scores_df.select(*group_cols, "n_rows", "accuracy", "f1", "fatal_recall")


def chart_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the saved models on the register and publish the data for the five result charts."""
    accidents_df = read_table(spark, sf_dir, "accidents")
    bundle = Bundle.from_tables(spark, sf_dir)
    return publish_charts(
        accidents_df, ACCIDENTS, bundle, scratch_folder(spark, "charts")
    )


def svm_sigmoid_refit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refit the saved SVM's calibration sigmoids on the register."""
    accidents_df = read_table(spark, sf_dir, "accidents")
    svm = _load_svm(spark, sf_dir)
    calibration_df = recalibrate_svm(
        accidents_df, ACCIDENTS, svm, scratch_folder(spark, "svm")
    )
    p_at_zero = (1 / (1 + exp("sigmoid_b"))).alias("p_at_zero")
    return calibration_df.select(
        "pair", "low_rows", "high_rows", "sigmoid_a", p_at_zero, "loss"
    )


def network_fine_tune(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fine-tune the saved network on the register for ten steps, reporting loss and accuracy."""
    accidents_df = read_table(spark, sf_dir, "accidents")
    network = _load_network(spark, sf_dir)
    return fine_tune_network(
        accidents_df, ACCIDENTS, network, scratch_folder(spark, "network")
    )


def _read_complete_accidents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ACCIDENTS.complete(
        read_repartitioned(spark, sf_dir, "accidents", "accident_id")
    )


def _load_svm(spark: SparkSession, sf_dir: str) -> Svm:
    return Svm.load(spark, sf_dir, Scaler.load(spark, sf_dir), CLASSES)


def _load_network(spark: SparkSession, sf_dir: str) -> Network:
    return Network.load(spark, sf_dir, Scaler.load(spark, sf_dir), CLASSES)


def _class_probability_columns() -> list[Column]:
    return probability_columns("probabilities", ACCIDENTS.class_names)
