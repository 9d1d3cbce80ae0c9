WITH rarities AS (
    SELECT (critical_flag = 'Critical')::INT AS label, violation_code_freq AS v
    FROM exploration_features
    WHERE critical_flag IN ('Critical', 'Not Critical')
),
spans AS (
    SELECT label, stddev_samp(v) * pow(count(*), -0.2) AS h, min(v) - 2 * h AS a, max(v) + 2 * h AS b,
           unnest(range(100))::INT AS point
    FROM rarities GROUP BY label HAVING min(v) < max(v)
),
curves AS (
    SELECT label, point, x, avg(exp(-0.5 * pow((x - v) / h, 2)) / (h * sqrt(2 * pi()))) AS height
    FROM (SELECT *, a + point * (b - a) / 99 AS x FROM spans) JOIN rarities USING (label)
    GROUP BY ALL
)
SELECT label, point, x, if(height < 1e-12, 0, height) AS density FROM curves
