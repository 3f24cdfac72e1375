"""Helpers for embedding small Python values as literals in a query plan."""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit, map_from_entries, try_element_at


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Encode a nested value as one JSON literal, parsed once during constant folding."""
    return from_json(lit(json.dumps(value)), data_type)


def lookup(key: Column, mapping: Mapping, key_type: str, value_type: str) -> Column:
    """Look up `key` in a literal map, returning null if it is missing."""
    entries = [{"key": key, "value": value} for key, value in mapping.items()]
    entries_col = nested_literal(
        entries, f"array<struct<key: {key_type}, value: {value_type}>>"
    )
    return try_element_at(map_from_entries(entries_col), key)
