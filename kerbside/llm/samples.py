"""Holdout split and size-limited samples for training classifiers."""

from itertools import groupby, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from kerbside.runtime import (
    checkpoint_dataframe,
    collect_bounded,
    create_local_dataframe,
)

MAX_LABELS = 1000
_HASH_RANGE = 1 << 52


def held_out(key: str = "doc_id") -> Column:
    """Return whether a row is in the 20% holdout set. Null keys are never held out."""
    return (crc32(col(key).cast("string").cast("binary")) % 5).eqNullSafe(0)


def balanced_sample(df: DataFrame, key_cols: list[str], max_rows: int) -> DataFrame:
    """Sample an equal share of `max_rows` per `label`, taking the lowest hashes of `key_cols`.

    Every label gets at least one row. `weight` is the number of input rows each sampled row
    represents. Rows must be small and unique by label and key. Executors pre-filter each label to
    slightly more than its quota, so only those candidates are collected to the driver.
    """
    spark = df.sparkSession
    counts_df = df.groupBy("label").count()
    label_counts = dict(collect_bounded(counts_df, MAX_LABELS))
    quota = max(1, max_rows // max(1, len(label_counts)))
    padded_quota = int(1.25 * quota) + 200
    candidates_df = (
        df.join(
            broadcast(
                create_local_dataframe(spark, label_counts.items(), counts_df.schema)
            ),
            "label",
        )
        .withColumn(
            "draw", pmod(xxhash64(*key_cols, lit(max_rows)), _HASH_RANGE) / _HASH_RANGE
        )
        .filter(col("draw") * col("count") <= padded_quota)
        .select("label", "draw", struct(*df.columns).alias("row"))
    )
    candidates = sorted(
        collect_bounded(candidates_df, 2 * padded_quota * len(label_counts))
    )
    sampled_rows = [
        (*candidate.row, max(1.0, label_counts[label] / quota))
        for label, group in groupby(candidates, lambda candidate: candidate.label)
        for candidate in islice(group, quota)
    ]
    return create_local_dataframe(
        spark, sampled_rows, df.withColumn("weight", lit(1.0)).schema
    )


def sample_labelled_texts(
    docs_df: DataFrame, labels_df: DataFrame, label: Column, max_docs: int
) -> DataFrame:
    """Return a `balanced_sample` of the labelled documents as (doc_id, label, weight, text).

    Null ids and null labels are dropped. Duplicate ids resolve to the maximum label and text, and
    null text becomes an empty string. Ids are sampled first, so only sampled texts are shuffled.
    """
    doc_labels_df = (
        labels_df.groupBy("doc_id")
        .agg(F.max(label).alias("label"))
        .filter("label IS NOT NULL")
    )
    matched_df = checkpoint_dataframe(
        doc_labels_df.join(docs_df.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sample_df = broadcast(balanced_sample(matched_df, ["doc_id"], max_docs))
    texts_df = docs_df.select("doc_id", "text").join(sample_df, "doc_id")
    text = coalesce(F.max("text"), lit("")).alias("text")
    return checkpoint_dataframe(texts_df.groupBy("doc_id", "label", "weight").agg(text))


def binary_label(col_name: str) -> Column:
    """Return the column as an integer if its value is 0 or 1, and null otherwise."""
    return when(col(col_name).cast("double").isin(0, 1), col(col_name).cast("int"))
