"""Queries that update, decode and audit the accident register."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from kerbside.domain import ACCIDENTS, CLASSES, LABEL
from kerbside.jobs.register import merge_reports
from kerbside.operators import codes
from kerbside.operators.features import compute_class_distribution
from kerbside.operators.reports import ENCODED_COLUMNS, recode_reports
from kerbside.operators.rows import count_rows, deduplicate_by_key
from kerbside.runtime import scratch_folder
from kerbside.sources.tables import read_dictionary, read_dimension, read_table


def report_recode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each report's ten values as model codes and count the unmatched values."""
    reports_df = read_table(spark, sf_dir, "accident_reports")
    recoded_df = recode_reports(reports_df, read_dictionary(spark, sf_dir))
    codes_df = recoded_df.select(
        "report_id", "accident_id", *ENCODED_COLUMNS, "unmatched"
    )
    return deduplicate_by_key(codes_df, ["report_id"])


def report_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert valid reports into the register and return each row with its source report ID."""
    return merge_reports(
        read_table(spark, sf_dir, "accidents"),
        read_table(spark, sf_dir, "accident_reports"),
        read_dictionary(spark, sf_dir),
        scratch_folder(spark, "register"),
    ).drop("reported_at")


def accident_decode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode each accident's codes to labels and add its severity name, color, advice and badge."""
    accidents_df = read_table(spark, sf_dir, "accidents").withColumnRenamed(
        LABEL, "severity_index"
    )
    classes_df = read_dimension(spark, sf_dir, "severity_classes")
    return codes.with_class_details(accidents_df, classes_df).select(
        "accident_id",
        *(
            codes.words_of_code(spec).alias(spec.feature)
            for spec in read_dictionary(spark, sf_dir)
        ),
        "severity",
        "color",
        "advice",
        "badge",
        codes.source_severity_of_class(col("severity_index")).alias("source_severity"),
    )


def accident_domain_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count values inside and outside the data dictionary's domains, by district and column."""
    domains = {spec.feature: spec.codes for spec in read_dictionary(spark, sf_dir)}
    accidents_df = read_table(spark, sf_dir, "accidents")
    return codes.domain_audit(accidents_df, domains | {LABEL: CLASSES}, by="district")


def class_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the count and percentage of each severity class, overall and by district."""
    counts_df = count_rows(read_table(spark, sf_dir, "accidents"), ["district", LABEL])
    overall_df = compute_class_distribution(
        counts_df, ACCIDENTS, [], "n_rows"
    ).withColumn("scope", lit("all"))
    return (
        compute_class_distribution(counts_df, ACCIDENTS, ["district"], "n_rows")
        .withColumn("scope", lit("district"))
        .unionByName(overall_df, allowMissingColumns=True)
        .withColumnRenamed("label", "severity_index")
        .join(
            read_dimension(spark, sf_dir, "severity_classes"), "severity_index", "left"
        )
        .select("scope", "district", "severity_index", "severity", "n_rows", "percent")
    )
