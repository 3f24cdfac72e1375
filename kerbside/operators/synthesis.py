"""Generate a synthetic labelled accident data set of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from kerbside.domain import ACCIDENTS, LABEL, SEED, FeatureSpec
from kerbside.functions.draws import random_categorical, random_gaussian
from kerbside.functions.risk import RISK_CUTS, risk_score, severity_bucket
from kerbside.operators.rows import block_filter_pushdown

NOISE_STDDEV = 0.45

FeatureDistributions = Mapping[str, Mapping[int, float]]

# Sampling weights for each feature's codes, used when no data dictionary is supplied.
DEFAULT_DISTRIBUTIONS = {
    "hour_of_day": dict.fromkeys(range(24), 1.0),
    "speed_limit_kmh": {30: 0.35, 50: 0.30, 70: 0.20, 100: 0.10, 120: 0.05},
    "weather_condition": {0: 0.62, 1: 0.28, 2: 0.10},
    "road_type": {0: 0.55, 1: 0.25, 2: 0.12, 3: 0.08},
    "light_condition": {0: 0.58, 1: 0.30, 2: 0.12},
    "number_of_vehicles": dict.fromkeys(range(1, 6), 1.0),
    "alcohol_involved": {0: 0.82, 1: 0.18},
    "seatbelt_worn": {0: 0.25, 1: 0.75},
    "road_surface": {0: 0.62, 1: 0.30, 2: 0.08},
}


def get_feature_distributions(
    dictionary: Sequence[FeatureSpec],
) -> FeatureDistributions:
    return {
        spec.feature: dict(zip(spec.codes, spec.draw_shares, strict=True))
        for spec in dictionary
    }


def generate_accidents(
    ids_df: DataFrame,
    distributions: FeatureDistributions = DEFAULT_DISTRIBUTIONS,
    seed: int = SEED,
) -> DataFrame:
    """Generate one row per `accident_id` with independent features, noise and a risk-based label.

    Each row is deterministic given the seed and its id.
    """
    key = ACCIDENTS.key
    sampled_df = ids_df.select(
        key,
        *(
            random_categorical(key, weights, name, seed).alias(name)
            for name, weights in distributions.items()
        ),
        random_gaussian(key, 0.0, NOISE_STDDEV, "noise", seed).alias("noise"),
    )
    label = severity_bucket(risk_score(noise=col("noise")), RISK_CUTS)
    return block_filter_pushdown(sampled_df, [*distributions, "noise"]).withColumn(
        LABEL, label
    )
