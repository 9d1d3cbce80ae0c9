WITH cells AS (
    SELECT measure, value,
           quantile_cont(value, 0.01) OVER (PARTITION BY measure) AS low,
           quantile_cont(value, 0.99) OVER (PARTITION BY measure) AS high
    FROM (UNPIVOT (SELECT * FROM measured_records)
          ON num_inspections, score, critical_to_non_critical_ratio, num_critical
          INTO NAME measure VALUE value)
)
SELECT measure, low, high, count(*) FILTER (value < low) AS rows_below,
       count(*) FILTER (value > high) AS rows_above
FROM (SELECT unnest(['num_inspections', 'score', 'critical_to_non_critical_ratio', 'num_critical'])
             AS measure)
LEFT JOIN cells USING (measure)
GROUP BY ALL
