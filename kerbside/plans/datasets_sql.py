"""DuckDB reference queries for `datasets`."""

from kerbside.plans.common_sql import FEATURE_COLUMNS_SQL, render_per_feature
from kerbside.sources.text_files import CSV_HEADER

DATASET_CSV_EXPORT = f"SELECT {FEATURE_COLUMNS_SQL}, accident_severity FROM accidents"

DATASET_CSV_LOAD = rf"""
WITH trimmed AS (
    SELECT file_id, line_no,
           regexp_replace(regexp_replace(line, '^\x{{FEFF}}', ''), '\r$', '') AS text
    FROM dataset_lines
), parsed AS (
    SELECT file_id, line_no,
           [CASE WHEN regexp_full_match(field, '[+-]?[0-9]+|"[+-]?[0-9]+"')
                 THEN try_cast(trim(field, '"') AS INT) END
            FOR field IN string_split(text, ',')] AS fields
    FROM trimmed WHERE text NOT IN ('', '{CSV_HEADER}')
)
SELECT file_id, line_no,
       len(fields) = 10 AND list_count(fields) = 10 AND fields[10] IN (0, 1, 2) AS accepted,
       {render_per_feature("if(accepted, fields[{number} + 1], NULL) AS {name}")},
       if(accepted, fields[10], NULL) AS accident_severity
FROM parsed
"""
