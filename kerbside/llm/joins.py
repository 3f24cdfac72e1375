"""Join helpers that handle heavily skewed keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    explode,
    expr,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from kerbside.runtime import (
    checkpoint_dataframe,
    collect_bounded,
    create_local_dataframe,
)

MAX_BROADCAST_ROWS = 500_000
MAX_HOT_KEYS = 10_000
MIN_ROWS_PER_PART = 1000
_NUM_SALTS = 64


class HotKeys:
    """Detects hot keys in a single-column DataFrame and salts them in joins.

    A key is hot if its row count exceeds the salt bucket size. That size is at least
    1 / `MAX_HOT_KEYS` of all rows, so at most `MAX_HOT_KEYS` keys are ever broadcast.
    """

    def __init__(self, keys_df: DataFrame):
        bucket_size = max(MIN_ROWS_PER_PART, keys_df.count() // MAX_HOT_KEYS)
        salt_counts_df = keys_df.groupBy(*keys_df.columns).agg(
            ceil(count("*") / bucket_size).alias("parts")
        )
        hot_keys = collect_bounded(salt_counts_df.filter("parts > 1"), MAX_HOT_KEYS)
        self._parts = (
            create_local_dataframe(
                keys_df.sparkSession, hot_keys, salt_counts_df.schema
            )
            if hot_keys
            else None
        )

    def join(
        self, rows: DataFrame, lookup_df: DataFrame, on: list[str], salt_by: str
    ) -> DataFrame:
        """Inner join on the `on` columns, the first of which is the skewed key.

        For hot keys, `rows` is salted by a hash of `salt_by` and `lookup_df` is replicated per salt.
        """
        if self._parts is None:
            return rows.join(lookup_df, on)
        hot_keys_df = broadcast(self._parts.toDF(on[0], "parts"))
        n_salts = coalesce("parts", lit(1))

        def add_salt(df: DataFrame, salt: Column) -> DataFrame:
            return (
                df.join(hot_keys_df, on[0], "left")
                .withColumn("salt", salt)
                .drop("parts")
            )

        salted_df = add_salt(rows, pmod(xxhash64(salt_by), n_salts))
        replicated_df = add_salt(lookup_df, explode(sequence(lit(0), n_salts - 1)))
        return salted_df.join(replicated_df, [*on, "salt"]).drop("salt")


def with_group_aggregates(
    rows: DataFrame,
    key: str,
    salt_by: str,
    *summary: Column,
    having: Column | None = None,
) -> DataFrame:
    """Add the per-`key` `summary` aggregates to each row, keeping groups that satisfy `having`.

    Unlike a window function, this does not shuffle a whole group to one partition. Groups are
    aggregated map-side, and each result is replicated to the non-empty ones of the group's 64 salt
    buckets, assigned by hashing `salt_by`. Adaptive query execution can split a bucket further.
    `rows` is scanned twice, and rows with null keys are dropped.
    """
    salted_df = rows.withColumn("salt", pmod(xxhash64(salt_by), _NUM_SALTS).cast("int"))
    aggregates_df = salted_df.groupBy(key).agg(
        *summary, expr("bit_or(shiftleft(1L, salt)) AS salts")
    )
    if having is not None:
        aggregates_df = aggregates_df.filter(having)
    used_salts = expr(
        f"filter(sequence(0, {_NUM_SALTS - 1}), salt -> getbit(salts, salt) = 1)"
    )
    replicated_df = aggregates_df.withColumn("salt", explode(used_salts)).drop("salts")
    return salted_df.join(replicated_df, [key, "salt"]).drop("salt")


def materialize_for_join(rows: DataFrame) -> DataFrame:
    """Checkpoint a narrow DataFrame and hint a broadcast join if small, or sort-merge otherwise."""
    checkpointed_df = checkpoint_dataframe(rows)
    return (
        broadcast(checkpointed_df)
        if checkpointed_df.count() <= MAX_BROADCAST_ROWS
        else checkpointed_df.hint("merge")
    )


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Keep one row per `doc_id`, choosing the greatest `text`. Rows with a null ID are all kept.

    Duplicates are detected from the IDs alone, so documents are not shuffled if there are none.
    """
    counts_df = docs.filter("doc_id IS NOT NULL").groupBy("doc_id").count()
    duplicate_ids_df = materialize_for_join(
        counts_df.filter("count > 1").select("doc_id")
    )
    if duplicate_ids_df.isEmpty():
        return docs
    max_text_row = max_by(struct("*"), struct("text")).alias("chosen")
    deduplicated_df = (
        docs.join(duplicate_ids_df, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(max_text_row)
    )
    unique_df = docs.join(
        duplicate_ids_df, docs["doc_id"] == duplicate_ids_df["doc_id"], "left_anti"
    )
    return unique_df.unionByName(deduplicated_df.select("chosen.*"))
