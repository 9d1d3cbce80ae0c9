WITH totals AS (
    SELECT boro AS boro_name, count(*) FILTER (critical_flag = 'Critical') AS n
    FROM stripped_records WHERE boro IS NOT NULL GROUP BY boro
),
scaled AS (
    SELECT boro_name, n AS critical_records,
           (n - min(n) OVER ()) / greatest(max(n) OVER () - min(n) OVER (), 1) AS intensity
    FROM totals
)
SELECT * FROM boroughs LEFT JOIN scaled USING (boro_name)
