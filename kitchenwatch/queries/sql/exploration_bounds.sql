WITH cells AS (
    SELECT 'violation_code_freq' AS measure, violation_code_freq AS value FROM code_rarity
    UNION ALL
    SELECT measure, value
    FROM (UNPIVOT (SELECT * FROM explored_records)
          ON num_inspections, score, critical_to_non_critical_ratio, num_critical
          INTO NAME measure VALUE value)
)
SELECT measure, quantile_cont(value, 0.01) AS low, quantile_cont(value, 0.99) AS high
FROM (SELECT unnest(['violation_code_freq', 'num_inspections', 'score',
                     'critical_to_non_critical_ratio', 'num_critical']) AS measure)
LEFT JOIN cells USING (measure)
GROUP BY measure
