WITH merged AS (
    SELECT *,
       if(regexp_full_match(inspection_date, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}')
              AND inspection_date >= '0001',
          try_strptime(inspection_date, '%Y-%m-%dT%H:%M:%S.%g'), NULL) AS moment
    FROM (SELECT row_id, trim(COLUMNS(* EXCLUDE (row_id, update_id)), (SELECT ws FROM white_space))
          FROM merge_updates)
)
SELECT row_id, camis, moment AS inspection_date, count(*) OVER past AS prior_records,
       count(*) FILTER (critical_flag = 'Critical') OVER past AS prior_critical,
       if(violation_code IS NULL, 0,
          row_number() OVER (PARTITION BY camis, violation_code ORDER BY moment, row_id) - 1)
           AS prior_same_code,
       lag(row_id) OVER (PARTITION BY camis ORDER BY moment, row_id) AS prev_row_id
FROM merged
WHERE camis IS NOT NULL AND moment IS NOT NULL
WINDOW past AS (PARTITION BY camis ORDER BY moment, row_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
