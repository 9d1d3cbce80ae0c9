SELECT dba,
       (row_number() OVER (PARTITION BY dba ORDER BY inspection_date DESC, row_id DESC))::INT
           AS recency,
       row_id, camis, inspection_date, violation_code, critical_flag
FROM dated_records
WHERE dba IS NOT NULL
QUALIFY recency <= 10
