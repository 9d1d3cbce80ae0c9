WITH ratios AS (
    SELECT (critical_flag = 'Critical')::INT AS label, critical_to_non_critical_ratio AS v,
           quantile_cont(v, [0.25, 0.5, 0.75]) OVER (PARTITION BY critical_flag) AS q
    FROM exploration_features
    WHERE critical_flag IN ('Critical', 'Not Critical')
),
fenced AS (
    SELECT *, greatest(q[1] - v, v - q[3]) - 1.5 * (q[3] - q[1]) > 1e-9 AS is_outlier FROM ratios
)
SELECT label, count(*) AS records, q[1] AS q1, q[2] AS median, q[3] AS q3,
       least(q[1], min(v) FILTER (NOT is_outlier)) AS low_whisker,
       greatest(q[3], max(v) FILTER (NOT is_outlier)) AS high_whisker,
       count(*) FILTER (is_outlier) AS outliers
FROM fenced
GROUP BY label, q
