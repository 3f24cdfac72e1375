"""What-if analysis: score the same accidents under alternative scenarios."""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, posexplode

from kerbside.models.inference import (
    Classifier,
    Outputs,
    with_fixed_batch_size,
    score_memoized,
)
from kerbside.operators.rows import count_rows, spread

# A scenario maps each feature it modifies to a function that transforms the feature's values.
Scenario = Mapping[str, Callable[[np.ndarray], np.ndarray]]


def compute_expected_outcomes(
    df: DataFrame,
    model: Classifier,
    scenarios: Mapping[str, Scenario],
    group_cols: Sequence[str],
) -> DataFrame:
    """Compute `n_rows`, `expected` class counts and the `lowered` count per group and scenario.

    A row counts as `lowered` if its predicted class is lower than in the first (baseline) scenario.
    All scenarios for a row are scored in the same call, so comparing them needs no join.
    """
    n_classes = len(model.classes)

    def evaluate_scenarios(x: np.ndarray) -> Outputs:
        outcomes = []
        for scenario in scenarios.values():
            x_modified = x.copy()
            for feature, transform in scenario.items():
                feature_idx = model.features.index(feature)
                x_modified[:, feature_idx] = transform(x[:, feature_idx])
            outcomes.append(model.evaluate(x_modified))
        return {
            "predicted": np.stack(
                [outcome["predicted"] for outcome in outcomes], axis=1
            ),
            "probabilities": np.hstack(
                [outcome["probabilities"] for outcome in outcomes]
            ),
        }

    fields = "predicted: array<int>, probabilities: array<double>"
    expected_exprs = (
        f"sum(n_rows * outcomes.probabilities[number * {n_classes} + {i}])"
        for i in range(n_classes)
    )
    is_below_baseline = "outcomes.predicted[number] < outcomes.predicted[0]"
    return (
        spread(count_rows(df, [*group_cols, *model.features]), model.features)
        .withColumn(
            "outcomes",
            score_memoized(
                with_fixed_batch_size(evaluate_scenarios), model.features, fields
            ),
        )
        .select("*", posexplode(lit(list(scenarios))).alias("number", "scenario"))
        .groupBy(*group_cols, "scenario")
        .agg(
            expr("sum(n_rows) AS n_rows"),
            expr(f"array({', '.join(expected_exprs)}) AS expected"),
            expr(f"sum(if({is_below_baseline}, n_rows, 0)) AS lowered"),
        )
    )
