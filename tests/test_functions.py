import numpy as np
import pytest
from pyspark.sql.functions import col, lit
from kerbside.functions import risk
from kerbside.functions.literals import lookup
from kerbside.functions.numbers import percent_text, probability_percent, top_class
from kerbside.runtime import create_local_dataframe
from kerbside.sources.tables import FEATURE_CODES_DDL


@pytest.mark.parametrize(
    ("codes", "points", "rule_class"),
    [
        ((14, 50, 0, 0, 0, 2, 0, 1, 0), 194, 0),
        ((5, 30, 0, 0, 0, 1, 0, 1, 0), 117, 0),
        ((6, 30, 0, 0, 0, 1, 0, 1, 0), 0, 0),
        ((14, 30, 2, 0, 0, 1, 1, 1, 0), 540, 1),
        ((14, 120, 0, 1, 0, 1, 1, 1, 0), 990, 2),
        ((0, 120, 2, 3, 2, 5, 1, 0, 2), 2259, 2),
        ((None, 120, 2, 3, 2, 5, 1, 0, 2), None, None),
    ],
)
def test_risk_points_and_rule_class_at_thresholds(spark, codes, points, rule_class):
    accident_df = create_local_dataframe(spark, [codes], FEATURE_CODES_DDL)
    scored_df = accident_df.select(risk.risk_points(), risk.rule_class())
    assert tuple(scored_df.first()) == (points, rule_class)


def test_tie_breaking_and_half_even_rounding(spark):
    result_df = spark.range(1).select(
        top_class(lit([0.4, 0.4, 0.2])),
        *(probability_percent(lit(p)) for p in (1 / 3, 0.0625, 0.4375)),
        percent_text(lit(12.345)),
    )
    assert tuple(result_df.first()) == (0, 33.3, 6.2, 43.8, "1234.50%")


def test_lookup_preserves_quotes_and_returns_null_for_unknown_keys(spark):
    text = 'it\'s "γ"\\\n'
    rows = (
        spark.range(2)
        .select(lookup(col("id"), {0: text}, "bigint", "string"))
        .collect()
    )
    assert [row[0] for row in rows] == [text, None]
