"""Operators for the feed of text-valued reports that insert or update accidents in the register."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct, when

from kerbside.domain import FEATURES, LABEL, FeatureSpec
from kerbside.operators.codes import class_of_source_severity, code_of_words
from kerbside.operators.rows import block_filter_pushdown

ENCODED_COLUMNS = (*FEATURES, LABEL)

# The latest report for an accident takes precedence; ties are broken by the highest report id.
REPORT_ORDER_COLUMNS = ("reported_at", "report_id")

REGISTER_COLUMNS = (
    "accident_id",
    "district",
    "occurred_at",
    *ENCODED_COLUMNS,
    *REPORT_ORDER_COLUMNS,
)

_IS_VALID_REPORT = "accident_id IS NOT NULL AND unmatched = 0"


def recode_reports(
    reports_df: DataFrame, dictionary: Sequence[FeatureSpec]
) -> DataFrame:
    """Encode the text features and add the label; `unmatched` counts the values encoded as null.

    The original text is preserved in the `words` struct. Supports streaming DataFrames.
    """
    encoded_df = reports_df.withColumns(
        {spec.feature: code_of_words(spec) for spec in dictionary}
        | {
            LABEL: class_of_source_severity(col("source_severity")),
            "words": struct(*FEATURES),
        }
    )
    unmatched_count_sql = " + ".join(f"int({name} IS NULL)" for name in ENCODED_COLUMNS)
    return block_filter_pushdown(encoded_df, ENCODED_COLUMNS).withColumn(
        "unmatched", expr(unmatched_count_sql)
    )


def filter_valid_reports(encoded_df: DataFrame) -> DataFrame:
    """Return fully encoded reports that have an accident id, in the register schema."""
    return encoded_df.filter(_IS_VALID_REPORT).select(*REGISTER_COLUMNS)


def filter_invalid_reports(encoded_df: DataFrame) -> DataFrame:
    """Return distinct invalid reports with their original text; `faults` lists the bad columns."""
    fault_exprs = (
        f"if({name} IS NULL, '{name}', NULL)"
        for name in ("accident_id", *ENCODED_COLUMNS)
    )
    passthrough_cols = [
        name
        for name in encoded_df.columns
        if name not in (*ENCODED_COLUMNS, "words", "unmatched")
    ]
    return (
        encoded_df.filter(f"NOT ({_IS_VALID_REPORT})")
        .selectExpr(
            *passthrough_cols,
            "words.*",
            f"concat_ws(',', {', '.join(fault_exprs)}) AS faults",
        )
        .distinct()
    )


def nullify_unused_text(encoded_df: DataFrame) -> DataFrame:
    """For valid reports, null out the columns that only `filter_invalid_reports` needs."""
    unused_cols = set(encoded_df.columns) - {*REGISTER_COLUMNS, "unmatched"}
    return encoded_df.withColumns(
        {name: when(~expr(_IS_VALID_REPORT), col(name)) for name in unused_cols}
    )


def to_register_schema(accidents_df: DataFrame) -> DataFrame:
    """Convert accidents with no reports yet to the register schema, with null report columns."""
    return accidents_df.selectExpr(
        "*",
        "cast(NULL AS timestamp_ntz) AS reported_at",
        "cast(NULL AS bigint) AS report_id",
    ).select(*REGISTER_COLUMNS)


def apply_reports(register_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return the register with `updates_df` upserted by `accident_id`."""
    unchanged_df = register_df.join(
        updates_df.select("accident_id"), "accident_id", "left_anti"
    )
    return unchanged_df.unionByName(updates_df)
