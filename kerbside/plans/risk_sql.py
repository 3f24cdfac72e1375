"""DuckDB SQL equivalents of the `risk` queries."""

from kerbside.plans.common_sql import CLASS_NAMES, IS_USABLE, render_per_feature, share

_SCORED = """(
    SELECT *, (light_condition = 1)::INT AS dark_lit, (light_condition = 2)::INT AS dark_unlit,
           (hour_of_day BETWEEN 0 AND 5)::INT AS late_night,
           1 - seatbelt_worn::BIGINT AS no_seatbelt,
           [117 * late_night, 7 * (speed_limit_kmh::BIGINT - 30), 108 * weather_condition::BIGINT,
            36 * road_type::BIGINT, 99 * dark_lit + 198 * dark_unlit,
            54 * (number_of_vehicles::BIGINT - 1), 324 * alcohol_involved::BIGINT,
            252 * no_seatbelt, 99 * road_surface::BIGINT] AS terms,
           if(list_count(terms) = 9, list_sum(terms), NULL)::BIGINT AS points,
           (points >= 540)::INT + (points >= 990)::INT AS rule_class
    FROM accidents)"""

RISK_SCORING = f"""
SELECT accident_id, dark_lit, dark_unlit, late_night, no_seatbelt, points, points / 180 AS risk,
       rule_class
FROM {_SCORED}
"""

RISK_TERM_BREAKDOWN = f"""
WITH grouped AS (
    SELECT unnest([{CLASS_NAMES}[accident_severity + 1], 'all']) AS severity, terms
    FROM {_SCORED} WHERE {IS_USABLE}
)
SELECT severity, feature, count(*) AS n_rows, avg(risk) AS mean_risk, var_pop(risk) AS risk_variance
FROM (SELECT severity, unnest([{render_per_feature("'{name}'")}]) AS feature, unnest(terms) / 180 AS risk
      FROM grouped)
GROUP BY ALL
"""

RISK_CUTS = f"""
WITH ranked AS (
    SELECT points, count(*) OVER (ORDER BY points) AS up_to, count(*) OVER () AS n
    FROM {_SCORED} WHERE points IS NOT NULL
), candidates AS (
    SELECT *, unnest(['Serious', 'Fatal']) AS boundary, unnest([80, 95]) AS target_percent,
           unnest([540, 990]) AS set_cut
    FROM ranked
)
SELECT boundary, target_percent,
       min(points + 1) FILTER (100 * up_to >= target_percent * n) AS cut_points,
       min(100 * up_to / n) FILTER (100 * up_to >= target_percent * n) AS percent_below,
       100 * avg((points < set_cut)::INT) AS percent_below_set_cut
FROM candidates GROUP BY ALL
"""

RULE_BASELINE = f"""
WITH usable AS (SELECT *, unnest([0, 1, 2]) AS severity_index FROM {_SCORED} WHERE {IS_USABLE})
SELECT severity_index, severity,
       count(*) FILTER (accident_severity = severity_index) AS support,
       count(*) FILTER (rule_class = severity_index) AS predictions,
       count(*) FILTER (accident_severity = severity_index AND rule_class = severity_index) AS hits,
       {share("hits", "predictions")} AS precision, {share("hits", "support")} AS recall,
       {share("2 * hits", "predictions + support")} AS f1
FROM severity_classes LEFT JOIN usable USING (severity_index)
GROUP BY severity_index, severity
"""
