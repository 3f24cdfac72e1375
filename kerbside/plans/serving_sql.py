"""DuckDB SQL equivalents of the queries in `serving`."""

from kerbside.plans.requests_sql import PARSED_REQUESTS, VALID_REQUESTS
from kerbside.plans.saved_models_sql import build_model_ctes

REQUEST_SCORING_BATCH = f"""{build_model_ctes(PARSED_REQUESTS)}
SELECT request_id, error, model, model_name, severity_index, severity, upper(severity) AS badge,
       color, advice, round_even(100 * p[1], 1) AS pct_slight,
       round_even(100 * p[2], 1) AS pct_serious, round_even(100 * p[3], 1) AS pct_fatal
FROM inputs LEFT JOIN verdicts USING (model, x) LEFT JOIN model_catalog USING (model)
LEFT JOIN severity_classes ON severity_index = predicted
"""

# Covers all of `response_documents` except the raw JSON text, whose formatting is unspecified.
RESPONSE_VALUES = f"""
SELECT request_id, if(error IS NULL, 200, 400) AS status,
       if(error IS NULL, 'algo,color,probabilities,severity,severity_index', 'error') AS top_keys,
       error, severity, settings AS algo_key, pct_fatal
FROM ({REQUEST_SCORING_BATCH}) LEFT JOIN model_catalog USING (model)
"""

SHADOW_SCORING = f"""{build_model_ctes(VALID_REQUESTS)}
SELECT model, rf.predicted AS rf_class, svm.predicted AS svm_class, nn.predicted AS nn_class,
       count(*) AS requests
FROM inputs JOIN rf USING (x) JOIN svm USING (x) JOIN nn USING (x) GROUP BY ALL
"""
