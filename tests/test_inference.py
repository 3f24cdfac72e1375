import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length
from kerbside.models import blocks
from kerbside.models.blocks import Blocks
from kerbside.models.bundle import Bundle
from kerbside.models.inference import score_memoized
from kerbside.models.scaler import Scaler
from kerbside.operators.features import compute_balanced_weights
from kerbside.runtime import create_local_dataframe
from kerbside.sources.tables import read_table


def test_scaler_uses_population_stddev_and_unit_scale_for_constant_features(spark):
    train_df = create_local_dataframe(
        spark, [(1, 7), (2, 7), (3, 7), (4, 7)], "a int, b int"
    )
    scaler = Scaler.fit(train_df.repartition(3), ["a", "b"])
    scaled_df = create_local_dataframe(spark, [(1, 9)], train_df.schema).select(
        scaler.column("a"), scaler.column("b")
    )
    assert tuple(scaled_df.first()) == pytest.approx((-1.341641, 2.0))
    assert scaler.apply(np.array([1, 9])).tolist() == list(scaled_df.first())


def test_balanced_weights():
    assert compute_balanced_weights({0: 6, 1: 3, 2: 1}) == pytest.approx(
        {0: 5 / 9, 1: 10 / 9, 2: 10 / 3}
    )


def test_wide_outputs_are_computed_in_bounded_batches(spark):
    def evaluate(x):
        return {"vector": np.tile(x, 127), "rows_at_hand": np.full(len(x), len(x))}

    prediction_col = score_memoized(
        evaluate, ["id"], "vector: array<double>, rows_at_hand: bigint"
    )
    scored_df = spark.range(0, 55_000, numPartitions=1).withColumn(
        "answer", prediction_col
    )
    summary_df = scored_df.selectExpr(
        "count_if(answer.vector[126] = id)", "max(answer.rows_at_hand)"
    )
    assert tuple(summary_df.first()) == (55_000, 20_000)


def test_predictions_are_independent_of_partitioning(spark, medium):
    accidents = read_table(spark, medium, "accidents")
    for model in Bundle.load(spark, medium).models.values():
        original, repartitioned = (
            model.transform(df).toArrow().sort_by("accident_id")
            for df in (accidents, accidents.repartition(11))
        )
        assert original.equals(repartitioned)


def test_blocks_are_bounded_and_sum_over_every_row(spark, monkeypatch):
    monkeypatch.setattr(blocks, "MAX_BLOCK_VALUES", 1000)
    monkeypatch.setattr(blocks, "FAN_IN", 3)
    df = spark.range(10_000).selectExpr("1 AS one", "id")
    packed = Blocks.pack(df, ["id"], size=10_000, grain=10**6, cores=4)
    assert packed.count == 20
    assert packed.frame.agg(F.max(length("data"))).first()[0] < 1.2 * 8 * 1000
    totals = packed.sum_rows(
        lambda block: np.array([block.x.sum(), block["one"].sum()])
    )
    assert totals.tolist() == [49_995_000, 10_000]
