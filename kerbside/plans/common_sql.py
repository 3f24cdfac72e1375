"""DuckDB SQL fragments shared by the `_sql` modules."""

from kerbside.domain import FEATURES, REQUEST_KEYS


def render_per_feature(template: str, separator: str = ", ") -> str:
    """Render the template with each feature's `name`, zero-based `number` and request `key`."""
    return separator.join(
        template.format(name=name, number=index, key=REQUEST_KEYS[name])
        for index, name in enumerate(FEATURES)
    )


def is_json_object(text: str) -> str:
    """Build a SQL predicate that checks whether `text` is a standard JSON object.

    Trailing commas, NaN and Infinity are rejected explicitly because DuckDB accepts them.
    """
    outside_strings = rf"""regexp_replace({text}, '"(?:[^"\\]|\\.)*"', '""', 'g')"""
    return rf"""
        coalesce(json_valid({text}) AND regexp_matches({text}, '^\s*\{{')
                 AND NOT regexp_matches({outside_strings}, '(?i),\s*[\]}}]|nan|inf'), false)"""


def last_json_value(document: str, key: str) -> str:
    """Build SQL that extracts the value of the last occurrence of a key in a JSON object."""
    return f"""
        list_reverse(json_extract({document}, '$.*'))
            [list_position(list_reverse(json_keys({document})), {key})]"""


def share(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator})::DOUBLE / nullif({denominator}, 0), 0)"


FEATURE_COLUMNS_SQL = ", ".join(FEATURES)
IS_COMPLETE = render_per_feature("{name} IS NOT NULL", " AND ")
IS_USABLE = f"coalesce({IS_COMPLETE} AND accident_severity IN (0, 1, 2), false)"
COMPLETE_ACCIDENTS = f"(SELECT * FROM accidents WHERE {IS_COMPLETE})"
USABLE_ACCIDENTS = f"(SELECT * FROM accidents WHERE {IS_USABLE})"
CLASS_NAMES = "['Slight', 'Serious', 'Fatal']"

# Select-list fragment that unpivots each row into nine (feature, feature_no, code) rows.
UNPIVOT_FEATURES = f"""
    unnest([{render_per_feature("'{name}'")}]) AS feature,
    unnest([{render_per_feature("{number}")}]) AS feature_no,
    unnest([{FEATURE_COLUMNS_SQL}]) AS code"""


def class_scores_sql(predictions: str, group_by: str) -> str:
    """Build SQL for one-vs-rest counts and scores per group of `predictions` and class `label`."""
    return f"""(
        SELECT *, {share("hits", "predictions")} AS precision, {share("hits", "support")} AS recall,
               {share("2 * hits", "predictions + support")} AS f1
        FROM (SELECT {group_by}, label, count(*) AS n_rows,
                     count(*) FILTER (actual = label) AS support,
                     count(*) FILTER (predicted = label) AS predictions,
                     count(*) FILTER (actual = label AND predicted = label) AS hits
              FROM (SELECT *, unnest([0, 1, 2]) AS label FROM {predictions})
              GROUP BY ALL))"""


def confusion_matrix_sql(predictions: str, group_by: str) -> str:
    """Build SQL for a confusion matrix with nine (actual, predicted, n_rows) rows per group."""
    return f"""(
        SELECT {group_by}, (cell // 3)::INT AS actual, (cell % 3)::INT AS predicted,
               count(*) FILTER (own_cell = cell) AS n_rows
        FROM (SELECT {group_by}, 3 * actual + predicted AS own_cell, unnest(range(9)) AS cell
              FROM {predictions})
        GROUP BY ALL)"""
