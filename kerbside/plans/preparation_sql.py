"""DuckDB SQL equivalents of the `preparation` queries."""

from kerbside.plans.common_sql import (
    UNPIVOT_FEATURES,
    CLASS_NAMES,
    COMPLETE_ACCIDENTS,
    IS_USABLE,
    FEATURE_COLUMNS_SQL,
    USABLE_ACCIDENTS,
    render_per_feature,
)

FEATURE_VECTORS = f"""
SELECT accident_id, [{FEATURE_COLUMNS_SQL}]::DOUBLE[] AS features, accident_severity AS label FROM {USABLE_ACCIDENTS}
"""

SPLIT_TABLES = f"""
WITH classes AS (
    SELECT accident_severity AS label, count(*) AS c, sum(c) OVER () AS n, (n + 4) // 5 AS t
    FROM {USABLE_ACCIDENTS} GROUP BY label
), quotas AS (
    SELECT label, c, t * c // n
           + (row_number() OVER (ORDER BY t * c % n DESC, label)
              <= t - sum(t * c // n) OVER ())::INT
           AS held
    FROM classes
    UNION ALL SELECT unnest([0, 1, 2]), 0, 0
), named AS (
    SELECT unnest([{CLASS_NAMES}[label + 1], 'all']) AS severity, c, held FROM quotas
)
SELECT split, severity, sum(size)::BIGINT AS n_rows
FROM (SELECT severity, unnest(['train', 'test', 'all']) AS split,
             unnest([c - held, held, c]) AS size
      FROM named)
GROUP BY ALL
"""

SCALER_STATS = f"""
SELECT feature, feature_no, count(*) AS n_rows, avg(code) AS mean,
       if(min(code) = max(code), 1, stddev_pop(code)) AS scale
FROM (SELECT {UNPIVOT_FEATURES} FROM {USABLE_ACCIDENTS}) GROUP BY ALL
"""

_STANDARDIZED = (
    "(SELECT (a.{name} - mean) / scale FROM stats WHERE feature = '{name}') AS {name}"
)

STANDARDIZE_FEATURES = f"""
WITH stats AS ({SCALER_STATS})
SELECT accident_id, {IS_USABLE} AS is_training, {render_per_feature(_STANDARDIZED)} FROM accidents a
"""

CLASS_WEIGHTS = f"""
SELECT accident_id, accident_severity,
       count(*) OVER () / count(DISTINCT accident_severity) OVER ()
                        / count(*) OVER (PARTITION BY accident_severity) AS weight
FROM {USABLE_ACCIDENTS}
"""

RBF_GAMMA = f"""
WITH pooled AS (
    SELECT unnest(['raw', 'scaled']) AS basis, unnest([code, (code - mean) / scale]) AS value
    FROM (SELECT {UNPIVOT_FEATURES} FROM {USABLE_ACCIDENTS}) JOIN ({SCALER_STATS}) USING (feature)
)
SELECT basis, var_pop(value) AS cell_variance,
       if(cell_variance = 0, 1, 1 / (9 * cell_variance)) AS gamma
FROM pooled GROUP BY basis
"""

RBF_KERNEL_VALUES = f"""
WITH landmarks AS (
    SELECT row_number() OVER (ORDER BY count(*) DESC, {FEATURE_COLUMNS_SQL})::INT AS landmark_no, {FEATURE_COLUMNS_SQL}
    FROM {COMPLETE_ACCIDENTS} GROUP BY {FEATURE_COLUMNS_SQL} QUALIFY landmark_no <= 16
)
SELECT accident_id, landmark_no, exp(-sum(((a.code::DOUBLE - l.code) / spread) ** 2) / 9) AS kernel
FROM (SELECT accident_id, {UNPIVOT_FEATURES} FROM {COMPLETE_ACCIDENTS}) a
JOIN (SELECT landmark_no, {UNPIVOT_FEATURES} FROM landmarks) l USING (feature)
JOIN feature_specs USING (feature)
GROUP BY ALL
"""
