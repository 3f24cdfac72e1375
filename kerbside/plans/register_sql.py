"""DuckDB SQL equivalents of the `register` queries."""

from string import ascii_lowercase, ascii_uppercase

from kerbside.plans.common_sql import (
    UNPIVOT_FEATURES,
    FEATURE_COLUMNS_SQL,
    render_per_feature,
    share,
)

_CODE_LABELS = """(
    SELECT feature, unnest(codes) AS code, unnest(code_labels) AS words FROM feature_specs)"""

_CODE_LOOKUP = f"""(
    SELECT code FROM {_CODE_LABELS} WHERE feature = '{{name}}' AND lower(words) = translate(
        trim(r.{{name}}, ' ' || chr(9) || chr(10) || chr(13)),
        '{ascii_uppercase}', '{ascii_lowercase}')
) AS {{name}}"""

RECODED_REPORTS = f"""(
    SELECT *, (10 - list_count([{FEATURE_COLUMNS_SQL}, accident_severity]))::INT AS unmatched
    FROM (SELECT DISTINCT report_id, accident_id, reported_at, district, occurred_at,
                 {render_per_feature(_CODE_LOOKUP)},
                 if(source_severity IN (1, 2, 3), 3 - source_severity, NULL) AS accident_severity
          FROM accident_reports r))"""

LATEST_VALID_REPORTS = f"""(
    SELECT * FROM {RECODED_REPORTS} WHERE accident_id IS NOT NULL AND unmatched = 0
    QUALIFY row_number() OVER (
        PARTITION BY accident_id ORDER BY reported_at DESC, report_id DESC) = 1)"""

REPORT_RECODE = f"""
SELECT report_id, accident_id, {FEATURE_COLUMNS_SQL}, accident_severity, unmatched FROM {RECODED_REPORTS}
"""

REPORT_MERGE = f"""
WITH latest AS {LATEST_VALID_REPORTS}
SELECT accident_id, district, occurred_at, {FEATURE_COLUMNS_SQL}, accident_severity, report_id FROM latest
UNION ALL
SELECT accident_id, district, occurred_at, {FEATURE_COLUMNS_SQL}, accident_severity, NULL
FROM accidents ANTI JOIN latest USING (accident_id)
"""

_LABEL_LOOKUP = f"""(
    SELECT words FROM {_CODE_LABELS} WHERE feature = '{{name}}' AND code = a.{{name}}
) AS {{name}}"""

ACCIDENT_DECODE = f"""
SELECT accident_id, {render_per_feature(_LABEL_LOOKUP)}, severity, color, advice, upper(severity) AS badge,
       3 - severity_index AS source_severity
FROM accidents a LEFT JOIN severity_classes ON severity_index = accident_severity
"""

ACCIDENT_DOMAIN_AUDIT = f"""
WITH cells AS (
    SELECT district, {UNPIVOT_FEATURES} FROM accidents
    UNION ALL SELECT district, 'accident_severity', 9, accident_severity FROM accidents
), domains AS (
    SELECT feature, codes FROM feature_specs UNION ALL SELECT 'accident_severity', [0, 1, 2]
)
SELECT district, feature AS column_name, count(*) FILTER (code IS NULL) AS null_rows,
       count(*) FILTER (list_contains(codes, code)) AS inside_rows,
       count(*) FILTER (NOT list_contains(codes, code)) AS outside_rows,
       min(code) AS min_value, max(code) AS max_value
FROM cells JOIN domains USING (feature) GROUP BY ALL
"""

CLASS_DISTRIBUTION = f"""
WITH labelled AS (
    SELECT district, accident_severity, unnest([0, 1, 2]) AS severity_index
    FROM accidents WHERE accident_severity IN (0, 1, 2)
), scoped AS (
    SELECT 'district' AS scope, * FROM labelled
    UNION ALL SELECT 'all', NULL, accident_severity, severity_index FROM labelled
    UNION ALL SELECT 'all', NULL, NULL, unnest([0, 1, 2])
)
SELECT scope, district, severity_index, severity,
       count(*) FILTER (accident_severity = severity_index) AS n_rows,
       {share("100 * n_rows", "count(accident_severity)")} AS percent
FROM scoped JOIN severity_classes USING (severity_index)
GROUP BY scope, district, severity_index, severity
"""
