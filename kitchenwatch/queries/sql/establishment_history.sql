WITH counted AS (
    SELECT row_id, camis, inspection_date,
           count(*) OVER past - 1 AS num_inspections,
           count(*) FILTER (contains(action, 'Violations were cited')) OVER past
               AS cumulative_violations,
           count(*) FILTER (critical_flag = 'Critical') OVER past AS num_critical,
           count(*) FILTER (critical_flag = 'Not Critical') OVER past AS num_not_critical
    FROM clean_records
    WINDOW past AS (PARTITION BY camis ORDER BY inspection_date, row_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT row_id, camis, year(inspection_date) AS inspection_year,
       month(inspection_date) AS inspection_month, day(inspection_date) AS inspection_day,
       num_inspections, cumulative_violations,
       if(num_inspections > 0, cumulative_violations / num_inspections, 0) AS violation_percentage,
       num_critical, num_not_critical,
       num_critical / greatest(num_critical + num_not_critical, 1) AS percentage_critical,
       num_not_critical / greatest(num_critical + num_not_critical, 1) AS percentage_not_critical,
       num_critical / (num_not_critical + 1) AS critical_to_non_critical_ratio
FROM counted
