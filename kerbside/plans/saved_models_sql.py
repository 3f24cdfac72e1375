"""DuckDB SQL equivalents of the `saved_models` queries."""

from kerbside.plans.common_sql import (
    CLASS_NAMES,
    COMPLETE_ACCIDENTS,
    FEATURE_COLUMNS_SQL,
    USABLE_ACCIDENTS,
    class_scores_sql,
    confusion_matrix_sql,
    share,
)

_MODELS = """
nodes AS MATERIALIZED (
    SELECT tree_id, unnest(range(len(nodes)))::INT AS node_no, unnest(nodes, max_depth := 2)
    FROM forest_trees
), paths AS (
    SELECT x, tree_id, 0 AS node_no
    FROM (SELECT x, unnest((SELECT list(tree_id) FROM forest_trees)) AS tree_id FROM scenarios)
    UNION ALL
    SELECT x, tree_id, if(x[feature_no + 1] <= threshold, left_node, right_node)
    FROM paths JOIN nodes USING (tree_id, node_no) WHERE feature_no >= 0
), rf AS (
    SELECT x, [avg(class_weights[1] / list_sum(class_weights)),
               avg(class_weights[2] / list_sum(class_weights)),
               avg(class_weights[3] / list_sum(class_weights))] AS p,
           list_position(p, list_max(p)) - 1 AS predicted
    FROM paths JOIN nodes USING (tree_id, node_no) WHERE feature_no = -1 GROUP BY x
), scaled AS MATERIALIZED (
    SELECT x, list((code - center) / spread ORDER BY feature_no) AS z
    FROM (SELECT x, unnest(x) AS code, unnest(range(9)) AS feature_no FROM scenarios)
    JOIN feature_specs USING (feature_no) GROUP BY x
), margins AS (
    SELECT x, pair,
           intercept + list_sum([coefficients[i] * exp(-gamma * list_distance(z, vectors[i]) ** 2)
                                 FOR i IN range(1, len(vectors) + 1)]) AS margin,
           least(greatest(1 / (1 + exp(sigmoid_a * margin + sigmoid_b)), 1e-7), 1 - 1e-7)
               AS low_wins
    FROM (SELECT *, unnest(['0-1', '0-2', '1-2']) AS pair FROM scaled) JOIN svm_pairs USING (pair)
), pairwise AS MATERIALIZED (
    SELECT x, list(margin ORDER BY pair) AS m, list(low_wins ORDER BY pair) AS r
    FROM margins GROUP BY x
), quadratic AS MATERIALIZED (
    -- The sum of squares as a symmetric matrix, with 1 added everywhere to make it invertible.
    SELECT x, m, 1 + (1 - r[1]) ** 2 + (1 - r[2]) ** 2 AS a, 1 + r[1] ** 2 + (1 - r[3]) ** 2 AS d,
           1 + r[2] ** 2 + r[3] ** 2 AS f, 1 - r[1] * (1 - r[1]) AS b, 1 - r[2] * (1 - r[2]) AS c,
           1 - r[3] * (1 - r[3]) AS e
    FROM pairwise
), cofactors AS (
    SELECT x, m, [d * f - e * e + c * e - b * f + b * e - c * d,
                  c * e - b * f + a * f - c * c + b * c - a * e,
                  b * e - c * d + b * c - a * e + a * d - b * b] AS q,
           [(m[1] > 0)::INT + (m[2] > 0)::INT, (m[1] <= 0)::INT + (m[3] > 0)::INT,
            (m[2] <= 0)::INT + (m[3] <= 0)::INT] AS votes
    FROM quadratic
), svm AS (
    SELECT x, [part / list_sum(q) FOR part IN q] AS p,
           list_position(votes, list_max(votes)) - 1 AS predicted, m
    FROM cofactors
), units AS MATERIALIZED (
    SELECT layer_no, unit, biases[unit] AS bias,
           [outgoing[unit] FOR outgoing IN weights] AS incoming
    FROM (SELECT *, unnest(range(1, len(biases) + 1)) AS unit FROM network_layers)
), activations AS (
    SELECT x, 1 AS layer_no, z FROM scaled
    UNION ALL
    SELECT x, layer_no + 1, list(if(layer_no < 4, greatest(total, 0), total) ORDER BY unit)
    FROM (SELECT x, layer_no, unit, bias + list_dot_product(z, incoming) AS total
          FROM activations JOIN units USING (layer_no))
    GROUP BY x, layer_no
), nn AS (
    SELECT x, [part / list_sum(q) FOR part IN q] AS p,
           list_position(q, list_max(q)) - 1 AS predicted
    FROM (SELECT x, [exp(logit - list_max(z)) FOR logit IN z] AS q
          FROM activations WHERE layer_no = 5)
), verdicts AS (
    SELECT 'rf' AS model, x, p, predicted FROM rf
    UNION ALL SELECT 'svm', x, p, predicted FROM svm
    UNION ALL SELECT 'nn', x, p, predicted FROM nn
)"""

_PROBABILITIES = "p[1] AS p_slight, p[2] AS p_serious, p[3] AS p_fatal"


def build_model_ctes(relation: str) -> str:
    """Build a WITH clause that exposes `relation` as `inputs`, with the feature vector `x`.

    `rf`, `svm` and `nn` hold `p` and `predicted` for each distinct `x`; `verdicts` is their union.
    """
    return f"""
        WITH RECURSIVE inputs AS MATERIALIZED (SELECT *, [{FEATURE_COLUMNS_SQL}] AS x FROM {relation}),
        scenarios AS MATERIALIZED (SELECT DISTINCT x FROM inputs WHERE list_count(x) = 9),
        {_MODELS}"""


FOREST_SCORE = f"""{build_model_ctes(COMPLETE_ACCIDENTS)}
SELECT accident_id, predicted, {_PROBABILITIES} FROM inputs JOIN rf USING (x)
"""

SVM_VOTE = f"""{build_model_ctes(COMPLETE_ACCIDENTS)}
SELECT accident_id, m[1] AS margin_01, m[2] AS margin_02, m[3] AS margin_12, predicted
FROM inputs JOIN svm USING (x)
"""

SVM_PROBABILITIES = f"""{build_model_ctes(COMPLETE_ACCIDENTS)}
SELECT accident_id, predicted, list_position(p, list_max(p)) - 1 AS top_class, {_PROBABILITIES}
FROM inputs JOIN svm USING (x)
"""

NETWORK_SCORE = f"""{build_model_ctes(COMPLETE_ACCIDENTS)}
SELECT accident_id, predicted, {_PROBABILITIES} FROM inputs JOIN nn USING (x)
"""

_SCENARIO_INPUTS = f"""(
    SELECT 'as_is' AS scenario, * FROM {COMPLETE_ACCIDENTS}
    UNION ALL SELECT 'belted', * REPLACE (1 AS seatbelt_worn) FROM {COMPLETE_ACCIDENTS}
    UNION ALL SELECT 'sober', * REPLACE (0 AS alcohol_involved) FROM {COMPLETE_ACCIDENTS}
    UNION ALL SELECT 'slower', * REPLACE (least(speed_limit_kmh, 70) AS speed_limit_kmh)
              FROM {COMPLETE_ACCIDENTS})"""

WHAT_IF_SCENARIOS = f"""{build_model_ctes(_SCENARIO_INPUTS)}
SELECT district, scenario, count(*) AS n_rows, sum(p[2]) AS expected_serious,
       sum(p[3]) AS expected_fatal, count(*) FILTER (predicted < unchanged) AS lowered
FROM (SELECT *, max(predicted) FILTER (scenario = 'as_is') OVER (PARTITION BY accident_id)
                AS unchanged
      FROM inputs JOIN nn USING (x))
GROUP BY ALL
"""

_IMPORTANCE = """
weighted AS (
    SELECT x, accident_severity, count(*) / sum(count(*)) OVER (PARTITION BY accident_severity) AS w
    FROM inputs GROUP BY x, accident_severity
), impurities AS (
    SELECT tree_id, node_no, sum(w) - sum(w * w) / sum(w) AS impurity
    FROM (SELECT tree_id, node_no, accident_severity, sum(w) AS w
          FROM paths JOIN weighted USING (x) GROUP BY ALL)
    GROUP BY ALL
), gains AS (
    -- A split that sends all its rows one way gains exactly nothing, and drops out of the joins.
    SELECT n.tree_id, feature_no, sum(own.impurity - l.impurity - r.impurity) AS gain,
           sum(gain) OVER (PARTITION BY n.tree_id) AS tree_gain
    FROM nodes n JOIN impurities own USING (tree_id, node_no)
    JOIN impurities l ON l.tree_id = n.tree_id AND l.node_no = left_node
    JOIN impurities r ON r.tree_id = n.tree_id AND r.node_no = right_node
    GROUP BY n.tree_id, feature_no QUALIFY tree_gain > 1e-12
), importance AS (
    SELECT feature, feature_no,
           coalesce(100 * sum(gain / tree_gain) / (SELECT count(DISTINCT tree_id) FROM gains), 0)
               AS percent
    FROM feature_specs LEFT JOIN gains USING (feature_no) GROUP BY feature, feature_no
)"""

SAVED_FOREST_IMPORTANCE = f"""{build_model_ctes(USABLE_ACCIDENTS)}, {_IMPORTANCE}
SELECT feature, percent, row_number() OVER (ORDER BY percent, feature_no)::INT AS rank_no,
       percent >= median(percent) OVER () AS upper_tier
FROM importance
"""

_LABELLED_PREDICTIONS = """
judged AS MATERIALIZED (
    SELECT model, date_trunc('month', occurred_at)::DATE AS month_start,
           accident_severity AS actual, predicted
    FROM inputs JOIN verdicts USING (x)
)"""

SAVED_MODELS_MONTHLY_QUALITY = f"""{build_model_ctes(USABLE_ACCIDENTS)}, {_LABELLED_PREDICTIONS}
SELECT model, month_start, n_rows, sum(hits) / n_rows AS accuracy, sum(f1 * support) / n_rows AS f1,
       max(recall) FILTER (label = 2) AS fatal_recall
FROM {class_scores_sql("judged", "model, month_start")} GROUP BY model, month_start, n_rows
"""

CHART_TABLES = f"""{build_model_ctes(USABLE_ACCIDENTS)}, {_LABELLED_PREDICTIONS}, {_IMPORTANCE},
every_model AS (
    SELECT model, actual, predicted FROM judged
    UNION ALL SELECT unnest(['rf', 'svm', 'nn']), NULL, NULL
), scores AS {class_scores_sql("every_model", "model")}
SELECT 'comparison' AS chart, model, 'all' AS category, unnest(['accuracy', 'f1']) AS series,
       100 * unnest([{share("sum(hits)", "sum(support)")},
                     {share("sum(f1 * support)", "sum(support)")}]) AS value
FROM scores GROUP BY model
UNION ALL
SELECT 'confusion', model, {CLASS_NAMES}[actual + 1], {CLASS_NAMES}[predicted + 1], n_rows
FROM {confusion_matrix_sql("every_model", "model")}
UNION ALL
SELECT 'per_class', model, {CLASS_NAMES}[label + 1], unnest(['precision', 'recall', 'f1']),
       100 * unnest([precision, recall, f1])
FROM scores WHERE model = 'rf'
UNION ALL
SELECT 'importance', 'rf', feature, 'percent', percent FROM importance
UNION ALL
SELECT 'distribution', 'all', {CLASS_NAMES}[label + 1], unnest(['count', 'percent']),
       unnest([support, {share("100 * support", "sum(support) OVER ()")}])
FROM scores WHERE model = 'rf'
"""
