"""DuckDB reference queries for `archive`."""

from kerbside.domain import METRICS
from kerbside.plans.common_sql import is_json_object, last_json_value

_METRIC_COLUMNS = ", ".join(
    f"""max(if(json_type({value}) IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
               try_cast({value} ->> '$' AS DOUBLE), NULL))
            FILTER (file_name = 'metrics.json') AS {name}"""
    for name in METRICS
    for value in [last_json_value("entry", f"'{name}'")]
)

STORED_METRICS_LOAD = f"""
WITH latest AS (
    SELECT * FROM run_documents WHERE file_name IN ('metrics.json', 'classification_reports.json')
    QUALIFY row_number() OVER (
        PARTITION BY archive_id, file_name ORDER BY written_at DESC, document_id DESC) = 1
), readable AS MATERIALIZED (
    SELECT * FROM latest WHERE {is_json_object("body")}
), entries AS (
    SELECT archive_id, file_name, model, {last_json_value("body", "model")} AS entry
    FROM (SELECT *, unnest(json_keys(body)) AS model FROM readable)
)
SELECT archive_id, model, {_METRIC_COLUMNS},
       max(entry ->> '$')
           FILTER (file_name = 'classification_reports.json' AND json_type(entry) = 'VARCHAR')
           AS report
FROM entries GROUP BY archive_id, model
"""

METRIC_SERIES = f"""
SELECT archive_id, model, measure, 100 * value AS percent, printf('%.2f%%', 100 * value) AS display
FROM (UNPIVOT ({STORED_METRICS_LOAD}) ON {", ".join(METRICS)} INTO NAME measure VALUE value)
"""

METRICS_DISPLAY_TABLE = f"""
SELECT archive_id, model,
       {", ".join(f"printf('%.2f%%', 100 * {name}) AS {name}" for name in METRICS)}
FROM ({STORED_METRICS_LOAD} HAVING bool_or(file_name = 'metrics.json'))
"""

_NUMBER = r"([+-]?(?:[0-9]+\.[0-9]*|\.[0-9]+))"

STORED_REPORT_ROWS = rf"""
WITH lines AS (
    SELECT archive_id, model, unnest(parts) AS line,
           unnest(range(1, len(parts) + 1))::INT AS line_no
    FROM (SELECT *, string_split(report, chr(10)) AS parts FROM ({STORED_METRICS_LOAD}))
), matches AS (
    SELECT *, regexp_extract(line,
                             '^ *([^ ].*?) +{_NUMBER} +{_NUMBER} +{_NUMBER} +([+-]?[0-9]+) *$',
                             ['name', 'precision', 'recall', 'f1', 'support']) AS found
    FROM lines
    UNION ALL
    SELECT *, regexp_extract(line, '^ *(accuracy)()() +{_NUMBER} +([+-]?[0-9]+) *$',
                             ['name', 'precision', 'recall', 'f1', 'support'])
    FROM lines
)
SELECT archive_id, model, line_no, found.name AS row_name,
       try_cast(found.precision AS DOUBLE) AS precision, try_cast(found.recall AS DOUBLE) AS recall,
       try_cast(found.f1 AS DOUBLE) AS f1, try_cast(found.support AS BIGINT) AS support
FROM matches WHERE found.name <> ''
"""
