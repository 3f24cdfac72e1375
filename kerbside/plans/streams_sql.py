"""DuckDB SQL that reproduces the final results of the queries in `streams`."""

from kerbside.plans.common_sql import (
    FEATURE_COLUMNS_SQL,
    class_scores_sql,
    confusion_matrix_sql,
)
from kerbside.plans.evaluation_sql import VALID_PREDICTIONS
from kerbside.plans.preparation_sql import SCALER_STATS
from kerbside.plans.register_sql import LATEST_VALID_REPORTS, RECODED_REPORTS
from kerbside.plans.requests_sql import PARSED_REQUESTS, VALID_REQUESTS
from kerbside.plans.saved_models_sql import build_model_ctes
from kerbside.plans.serving_sql import REQUEST_SCORING_BATCH

REQUEST_SCORING_STREAM = f"""
SELECT * EXCLUDE (model_name, badge, advice) FROM ({REQUEST_SCORING_BATCH})
"""

STREAM_REQUEST_OUTCOMES = f"""
SELECT date_trunc('hour', coalesce(sent_at, received_at)) AS hour_start,
       coalesce(error, 'ok:' || model) AS outcome, count(*) AS requests
FROM {PARSED_REQUESTS} GROUP BY ALL
"""

STREAM_SEVERITY_WINDOWS = f"""{build_model_ctes(VALID_REQUESTS)}
SELECT time_bucket(INTERVAL 6 HOUR, coalesce(sent_at, received_at)) - to_hours(back)
           AS window_start,
       model, count(*) AS requests, count(*) FILTER (predicted = 0) AS slight,
       count(*) FILTER (predicted = 1) AS serious, count(*) FILTER (predicted = 2) AS fatal,
       avg(p[3]) AS mean_p_fatal
FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM inputs JOIN verdicts USING (model, x))
GROUP BY ALL
"""

STREAM_RUN_METRICS = f"""
SELECT run_id, model, stage, n_rows, sum(hits) / n_rows AS accuracy,
       sum(f1 * support) / n_rows AS f1
FROM {class_scores_sql(VALID_PREDICTIONS, "run_id, model, stage")} GROUP BY run_id, model, stage, n_rows
"""

STREAM_REPORT_UPSERT = f"""
SELECT accident_id, report_id, reported_at, {FEATURE_COLUMNS_SQL}, accident_severity FROM {LATEST_VALID_REPORTS}
"""

STREAM_REPORT_SCORING = f"""{build_model_ctes(f"{RECODED_REPORTS} WHERE unmatched = 0")},
judged AS (
    SELECT reported_at::DATE AS report_date, accident_severity AS actual, predicted
    FROM inputs JOIN rf USING (x)
)
SELECT * RENAME (n_rows AS reports) FROM {confusion_matrix_sql("judged", "report_date")}
"""

STREAM_SCALER_STATS = f"SELECT feature, n_rows, mean, scale FROM ({SCALER_STATS})"
