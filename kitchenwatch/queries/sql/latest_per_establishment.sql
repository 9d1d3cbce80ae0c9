SELECT camis, row_id, inspection_date, dba, violation_code, critical_flag, grade,
       count(*) OVER (PARTITION BY camis) AS num_records
FROM dated_records
WHERE camis IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY camis ORDER BY inspection_date DESC, row_id DESC) = 1
