"""DuckDB SQL equivalents of the `evaluation` queries."""

from kerbside.plans.common_sql import (
    UNPIVOT_FEATURES,
    CLASS_NAMES,
    class_scores_sql,
    confusion_matrix_sql,
)

VALID_PREDICTIONS = """(
    SELECT DISTINCT * FROM eval_predictions WHERE actual IN (0, 1, 2) AND predicted IN (0, 1, 2))"""
TEST_PREDICTIONS = f"(SELECT * FROM {VALID_PREDICTIONS} WHERE stage = 'test')"
WITH_PROBABILITIES = """(
    SELECT DISTINCT * FROM eval_predictions
    WHERE len(probabilities) = 3 AND len([p FOR p IN probabilities IF p BETWEEN 0 AND 1]) = 3)"""

_SCORES = class_scores_sql(TEST_PREDICTIONS, "run_id, model")

CONFUSION_MATRIX = (
    f"SELECT * FROM {confusion_matrix_sql(TEST_PREDICTIONS, 'run_id, model')}"
)

ONE_VS_REST_FLAGS = f"""
SELECT run_id, model, accident_id, severity_index, actual = severity_index AS is_actual,
       predicted = severity_index AS is_predicted
FROM (SELECT *, unnest([0, 1, 2]) AS severity_index FROM {TEST_PREDICTIONS})
"""

PER_CLASS_METRICS = f"""
SELECT run_id, model, label AS severity_index, hits AS tp, predictions - hits AS fp,
       support - hits AS fn, n_rows - tp - fp - fn AS tn, precision, recall, f1
FROM {_SCORES}
"""

CLASSIFICATION_REPORT = f"""
WITH scores AS {_SCORES}
SELECT run_id, model, {CLASS_NAMES}[label + 1] AS row_name, precision, recall, f1, support
FROM scores
UNION ALL
SELECT run_id, model, 'accuracy', NULL, NULL, sum(hits) / n_rows, n_rows
FROM scores GROUP BY run_id, model, n_rows
UNION ALL
SELECT run_id, model, 'macro avg', avg(precision), avg(recall), avg(f1), n_rows
FROM scores GROUP BY run_id, model, n_rows
UNION ALL
SELECT run_id, model, 'weighted avg', sum(precision * support) / n_rows,
       sum(recall * support) / n_rows, sum(f1 * support) / n_rows, n_rows
FROM scores GROUP BY run_id, model, n_rows
"""

CV_SUMMARY = f"""
SELECT run_id, model, count(*)::INT AS folds, sum(size)::BIGINT AS n_rows,
       avg(accuracy) AS cv_accuracy, min(accuracy) AS min_accuracy, max(accuracy) AS max_accuracy
FROM (SELECT run_id, model, fold, count(*) AS size, avg((actual = predicted)::INT) AS accuracy
      FROM {VALID_PREDICTIONS} WHERE stage = 'cv' AND fold IS NOT NULL GROUP BY ALL)
GROUP BY ALL
"""

EVALUATION_PUBLISH = f"""
SELECT run_id, model, round_even(sum(hits) / sum(support), 4) AS accuracy,
       round_even(any_value(cv_accuracy), 4) AS cv_accuracy,
       round_even(sum(f1 * support) / sum(support), 4) AS f1,
       round_even(sum(precision * support) / sum(support), 4) AS precision,
       round_even(sum(hits) / sum(support), 4) AS recall
FROM {_SCORES} LEFT JOIN ({CV_SUMMARY}) USING (run_id, model) GROUP BY run_id, model
"""

TOP_CLASS_MISMATCH = f"""
SELECT run_id, model, predicted,
       list_position(probabilities, list_max(probabilities)) - 1 AS top_class,
       count(*) AS n_rows,
       count(*) FILTER (list_sort(probabilities)[2] = list_max(probabilities)) AS tied_rows
FROM {WITH_PROBABILITIES} WHERE predicted IN (0, 1, 2) GROUP BY ALL
"""

MODEL_AGREEMENT = f"""
WITH verdicts AS (SELECT *, predicted = actual AS is_right FROM {TEST_PREDICTIONS})
SELECT run_id, a.model AS model_a, b.model AS model_b, count(*) AS n_rows,
       count(*) FILTER (a.predicted = b.predicted) AS same_class,
       count(*) FILTER (a.is_right AND b.is_right) AS both_right,
       count(*) FILTER (a.is_right AND NOT b.is_right) AS only_a_right,
       count(*) FILTER (b.is_right AND NOT a.is_right) AS only_b_right,
       count(*) FILTER (NOT a.is_right AND NOT b.is_right) AS both_wrong
FROM verdicts a JOIN verdicts b USING (run_id, accident_id) WHERE a.model < b.model GROUP BY ALL
"""

ACCURACY_BY_FEATURE = f"""
SELECT model, feature, code, count(*) AS n_rows, avg((predicted = actual)::INT) AS accuracy,
       count(*) FILTER (predicted < actual) AS underrated
FROM (SELECT model, actual, predicted, {UNPIVOT_FEATURES}
      FROM {TEST_PREDICTIONS} JOIN accidents USING (accident_id))
GROUP BY ALL
"""

PROBABILITY_CALIBRATION = f"""
SELECT model, severity_index, least(floor(10 * p), 9)::INT AS bin, count(*) AS n_rows,
       avg(p) AS mean_probability, avg((actual = severity_index)::INT) AS observed_share
FROM (SELECT model, actual, unnest([0, 1, 2]) AS severity_index, unnest(probabilities) AS p
      FROM {WITH_PROBABILITIES} WHERE stage = 'test' AND actual IN (0, 1, 2))
GROUP BY ALL
"""

CLASS_RANKING_QUALITY = f"""
WITH scored AS (
    SELECT run_id, model, actual, unnest([0, 1, 2]) AS severity_index, unnest(probabilities) AS p
    FROM {WITH_PROBABILITIES} WHERE stage = 'test' AND actual IN (0, 1, 2)),
ranked AS (
    SELECT run_id, model, severity_index, actual = severity_index AS is_positive,
           (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
           avg((actual = severity_index)::INT) OVER falling AS precision
    FROM scored
    WINDOW rising AS (PARTITION BY run_id, model, severity_index ORDER BY p),
           falling AS (PARTITION BY run_id, model, severity_index ORDER BY p DESC))
SELECT run_id, model, severity_index, count(*) FILTER (is_positive) AS positives,
       count(*) FILTER (NOT is_positive) AS negatives,
       (sum(mid_rank) FILTER (is_positive) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS roc_auc,
       avg(precision) FILTER (is_positive) AS average_precision
FROM ranked GROUP BY run_id, model, severity_index
"""
