"""Row-level DataFrame helpers shared by several operators."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, max_by, struct

from kerbside.runtime import settle_worker, ship_package


def deduplicate_by_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return one row per key, assuming rows with the same key are exact duplicates.

    Duplicates are reduced before the shuffle to avoid skew from hot keys. In batch mode, grouping
    on all columns does this through partial aggregation. Streaming deduplication keeps only the
    keys in state, with no watermark, and has no partial aggregation, so a UDF pre-filters each
    Arrow batch. The UDF receives only the keys; the other columns stay in the JVM.
    """
    if not df.isStreaming:
        return df.distinct()

    @arrow_udf("boolean")
    def is_first_in_batch(keys: pa.Array) -> pa.Array:
        settle_worker()
        keys_pdf = pa.Table.from_struct_array(keys).to_pandas(integer_object_nulls=True)
        return pa.array(~keys_pdf.duplicated())

    ship_package(df.sparkSession)
    prefiltered_df = df.where(is_first_in_batch.asNondeterministic()(struct(*key_cols)))
    return prefiltered_df.dropDuplicates(list(key_cols))


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `order_cols`. Each task shuffles only one row per key."""
    value_cols = [name for name in df.columns if name not in key_cols]
    latest = max_by(struct(*value_cols), struct(*order_cols)).alias("latest")
    return (
        df.groupBy(*key_cols)
        .agg(latest)
        .select(*key_cols, "latest.*")
        .select(df.columns)
    )


def count_rows(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Group by `group_cols` and return each group's row count as `n_rows`."""
    return df.groupBy(*group_cols).agg(expr("count(*) AS n_rows"))


def sum_counts(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Sum pre-aggregated `n_rows` counts by `group_cols`."""
    return counts_df.groupBy(*group_cols).agg(expr("sum(n_rows) AS n_rows"))


def spread(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Repartition by `key_cols` across all cores, for work that is expensive for its data size."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *key_cols)


def block_filter_pushdown(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Prevent downstream filters on `columns` from being pushed below this point.

    Catalyst pushes a filter down by inlining its columns' expressions, which repeatedly recomputes
    parsed or sampled values. Filters on a generator's output cannot be pushed past it.
    """
    passthrough_cols = [f"`{name}`" for name in df.columns if name not in columns]
    return df.selectExpr(
        *passthrough_cols, f"inline(array(struct({', '.join(columns)})))"
    )


def unpivot_features(
    df: DataFrame, features: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to long format, with `id_cols` and one (feature, code) row per feature."""
    return df.unpivot(list(id_cols), list(features), "feature", "code")
