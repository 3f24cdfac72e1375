"""Queries that generate, export and load labelled CSV data sets."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.jobs import datasets
from kerbside.operators.synthesis import get_feature_distributions
from kerbside.runtime import scratch_folder
from kerbside.sources.tables import read_dictionary, read_table
from kerbside.sources.text_files import read_dataset_csv


def dataset_generate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate a synthetic, risk-labelled accident for every id in the register."""
    ids_df = read_table(spark, sf_dir, "accidents").select("accident_id")
    distributions = get_feature_distributions(read_dictionary(spark, sf_dir))
    return datasets.generate_dataset(
        spark, ids_df, scratch_folder(spark, "generated"), distributions
    )


def dataset_csv_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the register's features and labels to CSV and read them back."""
    accidents_df = read_table(spark, sf_dir, "accidents")
    export_dir = datasets.export_dataset(accidents_df, scratch_folder(spark, "export"))
    return read_dataset_csv(spark, export_dir)


def dataset_csv_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the received CSV files and return every data line: typed if accepted, else quarantined."""
    output_dir = scratch_folder(spark, "loaded")
    datasets.load_dataset(spark, read_table(spark, sf_dir, "dataset_lines"), output_dir)
    return datasets.read_load_outcomes(spark, output_dir)
