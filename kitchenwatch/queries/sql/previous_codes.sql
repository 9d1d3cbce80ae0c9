SELECT row_id, camis,
       (row_number() OVER same_code - 1) / greatest(row_number() OVER same_place - 1, 1)
           AS violation_code_freq_by_camis,
       lag(violation_code, 1, 'Unknown') OVER same_place AS prev_violation_code,
       lag(critical_flag, 1, 'Unknown') OVER same_place AS prev_critical
FROM clean_records
WINDOW same_place AS (PARTITION BY camis ORDER BY inspection_date, row_id),
       same_code AS (PARTITION BY camis, violation_code ORDER BY inspection_date, row_id)
