"""Feature preparation queries: vectors, splits, scaling, class weights and kernels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, when

from kerbside.domain import ACCIDENTS, FEATURES, LABEL
from kerbside.jobs.preparation import publish_kernel_map, write_split_tables
from kerbside.models.kernel import kernel_values
from kerbside.models.scaler import Scaler
from kerbside.operators import features, sampling
from kerbside.operators.rows import count_rows
from kerbside.runtime import run_in_parallel, scratch_folder
from kerbside.sources.tables import read_repartitioned, read_table

NUM_LANDMARKS = 16


def feature_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each usable accident's label and its nine features in model input order."""
    return features.project_features(read_table(spark, sf_dir, "accidents"), ACCIDENTS)


def stratified_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split usable accidents into exact 80/20 train and test sets, stratified by class."""
    split_df = sampling.stratified_split(
        read_table(spark, sf_dir, "accidents"), ACCIDENTS
    )
    return split_df.select("accident_id", LABEL, "split")


def validation_holdout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each usable accident a role: test, validation (10% of the training split) or fit."""
    split_df = sampling.stratified_split(
        read_table(spark, sf_dir, "accidents"), ACCIDENTS
    )
    is_train = col("split") == "train"
    role = when(
        is_train,
        sampling.build_validation_role_column(split_df.filter(is_train), ACCIDENTS),
    )
    return split_df.select("accident_id", LABEL, role.otherwise("test").alias("role"))


def stratified_folds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign usable accidents to five equally sized folds, stratified by class."""
    folds_df = sampling.stratified_folds(
        read_table(spark, sf_dir, "accidents"), ACCIDENTS
    )
    return folds_df.select("accident_id", LABEL, "fold")


def split_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the scaled train and test tables and return their row counts by class."""
    accidents_df = read_table(spark, sf_dir, "accidents")
    written_df = write_split_tables(
        accidents_df, ACCIDENTS, scratch_folder(spark, "split")
    )
    return features.compute_split_sizes(written_df, ACCIDENTS).withColumnRenamed(
        "class_name", "severity"
    )


def scaler_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each feature's mean and population standard deviation over usable accidents."""
    usable_df = ACCIDENTS.usable(read_table(spark, sf_dir, "accidents"))
    return features.compute_feature_moments(usable_df, FEATURES).drop("variance")


def standardize_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Standardize the features of all accidents with a scaler fitted on usable rows only."""
    accidents_df = read_table(spark, sf_dir, "accidents")
    scaler = Scaler.fit(ACCIDENTS.usable(accidents_df), FEATURES)
    return accidents_df.select(
        "accident_id",
        ACCIDENTS.is_usable().alias("is_training"),
        *(scaler.column(name).alias(name) for name in FEATURES),
    )


def class_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the balanced class weight for each usable accident."""
    weighted_df = features.with_class_weights(
        read_table(spark, sf_dir, "accidents"), ACCIDENTS
    )
    return weighted_df.select("accident_id", LABEL, "weight")


def rbf_gamma(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the RBF gamma for the raw and standardized features of usable accidents."""
    usable_df = ACCIDENTS.usable(read_table(spark, sf_dir, "accidents"))
    return features.compute_rbf_gamma(
        features.compute_feature_moments(usable_df, FEATURES)
    )


def rbf_kernel_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the RBF kernel between each complete accident and the most frequent scenarios."""
    complete_df = ACCIDENTS.complete(read_table(spark, sf_dir, "accidents"))
    scenario_counts_df = count_rows(complete_df, FEATURES).orderBy(
        desc("n_rows"), *FEATURES
    )
    top_scenarios_df = scenario_counts_df.limit(NUM_LANDMARKS)
    scaler, landmarks = run_in_parallel(
        spark,
        [
            lambda: Scaler.load(spark, sf_dir),
            top_scenarios_df.select(*FEATURES).collect,
        ],
    )
    kernel_df = kernel_values(complete_df, scaler, landmarks, gamma=1 / len(FEATURES))
    return kernel_df.select("accident_id", "landmark_no", "kernel")


def rbf_feature_map(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map complete accidents to compact vectors whose dot products approximate the RBF kernel."""
    kernel_map = publish_kernel_map(
        ACCIDENTS.complete(read_table(spark, sf_dir, "accidents")),
        Scaler.load(spark, sf_dir),
        scratch_folder(spark, "kernel-map"),
    )
    complete_df = ACCIDENTS.complete(
        read_repartitioned(spark, sf_dir, "accidents", "accident_id")
    )
    return kernel_map.transform(complete_df).select("accident_id", "mapped")
