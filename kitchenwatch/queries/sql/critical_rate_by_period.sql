SELECT CASE WHEN m IS NULL THEN 'year' WHEN y IS NULL THEN 'month' ELSE 'year_month' END AS grain,
       coalesce(y, 0) AS inspection_year, coalesce(m, 0) AS inspection_month, count(*) AS records,
       count(*) FILTER (critical_flag = 'Critical') AS critical_records,
       count(*) FILTER (critical_flag IN ('Not Critical', 'Not Applicable')) AS not_critical_records,
       critical_records / records AS critical_rate
FROM (SELECT *, year(inspection_date) AS y, month(inspection_date) AS m FROM dated_records)
GROUP BY GROUPING SETS ((y), (m), (y, m))
