"""DuckDB SQL equivalents of the `requests` queries."""

from kerbside.plans.common_sql import (
    UNPIVOT_FEATURES,
    FEATURE_COLUMNS_SQL,
    USABLE_ACCIDENTS,
    render_per_feature,
    is_json_object,
    last_json_value,
    share,
)

_MEMBER = last_json_value("document", "'{key}'") + " AS {key}_json"

_INTEGER = r"""
    CASE WHEN json_type({key}_json) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             THEN try_cast(trunc(try_cast({key}_json ->> '$' AS DOUBLE)) AS INT)
         WHEN json_type({key}_json) = 'BOOLEAN' THEN (({key}_json ->> '$') = 'true')::INT
         WHEN json_type({key}_json) = 'VARCHAR'
             THEN try_cast(
                 regexp_extract({key}_json ->> '$', '^[\s\v]*([+-]?[0-9]+)[\s\v]*$', 1) AS INT)
    END AS {key}_value"""

_FIELD_ERROR = """
    WHEN {key}_json IS NULL THEN 'missing_field:{key}'
    WHEN {key}_value IS NULL THEN 'bad_value:{key}'"""

PARSED_REQUESTS = f"""(
    WITH documents AS MATERIALIZED (
        SELECT DISTINCT *, if({is_json_object("body")}, body, NULL) AS document FROM score_requests
    ), members AS MATERIALIZED (
        SELECT *, {render_per_feature(_MEMBER)}, {last_json_value("document", "'model'")} AS model_json
        FROM documents
    ), typed AS (
        SELECT *, {render_per_feature(_INTEGER)},
               if(model_json IS NULL, 'rf', coalesce(model_json ->> '$', '')) AS model_value
        FROM members
    )
    SELECT request_id, caller_id, sent_at, received_at, body,
           CASE WHEN document IS NULL THEN 'bad_json' {render_per_feature(_FIELD_ERROR, " ")}
                WHEN model_value NOT IN ('rf', 'svm', 'nn') THEN 'unknown_model' END AS error,
           if(error IS NULL, model_value, NULL) AS model,
           {render_per_feature("if(error IS NULL, {key}_value, NULL) AS {name}")}
    FROM typed)"""

VALID_REQUESTS = f"(SELECT * FROM {PARSED_REQUESTS} WHERE error IS NULL)"

REQUEST_PARSE = (
    f"SELECT request_id, error, model, {FEATURE_COLUMNS_SQL} FROM {PARSED_REQUESTS}"
)

REQUEST_REJECTS = f"""
SELECT request_id, caller_id, received_at, error, body FROM {PARSED_REQUESTS} WHERE error IS NOT NULL
"""

REQUEST_DOMAIN_FLAGS = f"""
SELECT request_id, bool_and(list_contains(codes, code)) AS in_domain,
       coalesce(string_agg(feature, ',' ORDER BY feature_no)
                    FILTER (NOT list_contains(codes, code)), '') AS outside
FROM (SELECT request_id, {UNPIVOT_FEATURES} FROM {VALID_REQUESTS}) JOIN feature_specs USING (feature, feature_no)
GROUP BY request_id
"""

FREQUENT_SCENARIOS = f"""
SELECT {FEATURE_COLUMNS_SQL}, count(*) AS requests FROM {VALID_REQUESTS}
GROUP BY {FEATURE_COLUMNS_SQL} QUALIFY 200 * count(*) >= sum(count(*)) OVER ()
"""

# The exact counts that `distinct_scenarios` approximates.
EXACT_SCENARIO_COUNTS = f"""
SELECT model, period, count(*) AS requests, count(DISTINCT [{FEATURE_COLUMNS_SQL}]) AS scenarios
FROM (SELECT *, unnest([strftime(received_at, '%Y-%m-%d'), 'all']) AS period FROM {VALID_REQUESTS})
GROUP BY ALL
"""

REQUEST_DRIFT = f"""
WITH sides AS (
    SELECT true AS is_training, {UNPIVOT_FEATURES} FROM {USABLE_ACCIDENTS}
    UNION ALL SELECT false, {UNPIVOT_FEATURES} FROM {VALID_REQUESTS}
), counts AS (
    SELECT feature, code, count(*) FILTER (is_training) AS training_rows,
           count(*) FILTER (NOT is_training) AS request_rows
    FROM sides GROUP BY ALL
), shares AS (
    SELECT *, {share("training_rows", "sum(training_rows) OVER own")} AS training_share,
           {share("request_rows", "sum(request_rows) OVER own")} AS request_share
    FROM counts WINDOW own AS (PARTITION BY feature)
)
SELECT *, sum(abs(training_share - request_share)) OVER (PARTITION BY feature) / 2
          AS feature_distance
FROM shares
"""
