"""Analyse the risk rule on a table: per-term contributions and score thresholds."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, inline, lit, shiftright

from kerbside.domain import ACCIDENTS, LABEL
from kerbside.functions.literals import lookup
from kerbside.functions.risk import POINTS_PER_RISK, TERMS, risk_points
from kerbside.operators.features import compute_feature_moments
from kerbside.operators.rows import count_rows
from kerbside.runtime import checkpoint_dataframe

# Points from 32-bit codes need 42 bits. Banding on the upper 21 bits limits both the number of
# bands and the distinct scores per band to about two million, regardless of the data.
_BAND_BITS = 21


def summarize_risk_terms(accidents_df: DataFrame) -> DataFrame:
    """Compute the mean and population variance of each feature's risk term, per class and 'all'."""
    class_name = lookup(col(LABEL), ACCIDENTS.names, "int", "string")
    points_df = ACCIDENTS.usable(accidents_df).select(
        explode(array(class_name, lit("all"))).alias("severity"),
        *(expr(f"{term} AS {feature}") for feature, term in TERMS.items()),
    )
    return compute_feature_moments(points_df, list(TERMS), ["severity"]).selectExpr(
        "severity",
        "feature",
        "n_rows",
        f"mean / {POINTS_PER_RISK} AS mean_risk",
        f"variance / {POINTS_PER_RISK**2} AS risk_variance",
    )


def compute_quantile_thresholds(
    accidents_df: DataFrame, boundaries: Mapping[str, tuple[int, int]]
) -> DataFrame:
    """Find the lowest threshold that meets each boundary's target percentage.

    `boundaries` maps names to (target percent, configured threshold). Quantiles are exact. They use
    cumulative row counts by score, summed within and then across score bands to avoid a global sort.
    """
    points_df = ACCIDENTS.complete(accidents_df).select(risk_points().alias("points"))
    score_counts_df = checkpoint_dataframe(count_rows(points_df, ["points"]))
    score_counts_df = score_counts_df.withColumn(
        "band", shiftright("points", _BAND_BITS)
    )
    band_counts_df = score_counts_df.groupBy("band").agg(
        F.sum("n_rows").alias("in_band")
    )
    offsets_df = band_counts_df.selectExpr(
        "band",
        "sum(in_band) OVER (ORDER BY band) - in_band AS before_band",
        "sum(in_band) OVER () AS total",
    )
    band_running_count = F.sum("n_rows").over(
        Window.partitionBy("band").orderBy("points")
    )
    cumulative_df = score_counts_df.join(offsets_df, "band").withColumn(
        "up_to", col("before_band") + band_running_count
    )
    boundary_exprs = (
        f"""struct('{name}' AS boundary, {target_percent} AS target_percent,
                   min(points + 1) FILTER (WHERE 100 * up_to >= {target_percent} * total) AS cut_points,
                   min(100D * up_to / total) FILTER (WHERE 100 * up_to >= {target_percent} * total)
                       AS percent_below,
                   100D * sum(if(points < {configured_threshold}, n_rows, 0)) / total
                       AS percent_below_set_cut)"""
        for name, (target_percent, configured_threshold) in boundaries.items()
    )
    summary_df = cumulative_df.groupBy("total").agg(
        expr(f"array({', '.join(boundary_exprs)}) AS results")
    )
    return summary_df.select(inline("results"))
