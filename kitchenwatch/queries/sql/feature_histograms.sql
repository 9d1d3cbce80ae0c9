WITH cells AS (
    SELECT measure, value
    FROM (UNPIVOT (SELECT * FROM explored_records)
          ON score, violation_percentage, num_critical, num_inspections
          INTO NAME measure VALUE value)
),
bins AS (
    SELECT measure, min(value) - if(min(value) = max(value), 0.5, 0) AS a,
           max(value) + if(min(value) = max(value), 0.5, 0) AS b, unnest(range(20))::INT AS bin
    FROM cells GROUP BY measure
)
SELECT bins.measure, bin, a + bin * (b - a) / 20 AS bin_low, a + (bin + 1) * (b - a) / 20 AS bin_high,
       count(value) AS records
FROM bins
LEFT JOIN cells ON cells.measure = bins.measure AND bin = least(floor(20 * (value - a) / (b - a)), 19)
GROUP BY ALL
