"""Strict parsing for columns that should contain exactly one standard JSON object.

Spark stops reading after the first JSON value, so it would accept `{} trailing junk`. To detect
this, the text is parsed as the first element of an array, followed by its own hash as a sentinel.
The sentinel can be the second element only if the text is exactly one value.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, expr, from_json, get, lit, when, xxhash64

from kerbside.runtime import _ALLOW_DUPLICATE_KEYS_CONF

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def with_json_object(df: DataFrame, json_col: str, output_col: str) -> DataFrame:
    """Parse `json_col` into a VARIANT column, which is null if the input is not a JSON object.

    Duplicate keys resolve to their last value, which requires calling `prepare_session` first.
    """
    if df.sparkSession.conf.get(_ALLOW_DUPLICATE_KEYS_CONF) != "true":
        raise RuntimeError(
            "call kerbside.runtime.prepare_session(spark) before parsing JSON"
        )
    wrapped = f"try_parse_json(concat('[', {json_col}, ',', string(xxhash64({json_col})), ']'))"
    validated = rf"""
        CASE WHEN startswith(ltrim(' \t\r\n', {json_col}), '{{')
              AND try_variant_get({output_col}, '$[1]', 'bigint') = xxhash64({json_col})
             THEN try_variant_get({output_col}, '$[0]') END"""
    return df.withColumn(output_col, expr(wrapped)).withColumn(
        output_col, expr(validated)
    )


def with_json_string_fields(
    df: DataFrame, json_col: str, output_col: str, keys: Iterable[str]
) -> DataFrame:
    """Extract `keys` into a struct of strings, which is null if the input is not a JSON object.

    This is several times faster than `with_json_object`, but does not preserve value types.
    """
    sentinel = xxhash64(json_col).cast("string")
    fields = ", ".join(f"{key}: string" for key in (*keys, "_seal"))
    wrapped = from_json(
        concat(lit('{"items":['), json_col, lit(',{"_seal":"'), sentinel, lit('"}]}')),
        f"items array<struct<{fields}>>, corrupt string",
        _STANDARD_JSON | {"columnNameOfCorruptRecord": "corrupt"},
    )
    items = col(output_col)["items"]
    corrupt = col(output_col)["corrupt"]
    validated = when(
        corrupt.isNull() & (get(items, 1)["_seal"] == sentinel), get(items, 0)
    )
    return df.withColumn(output_col, wrapped).withColumn(output_col, validated)
