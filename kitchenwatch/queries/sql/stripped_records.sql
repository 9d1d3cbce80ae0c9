-- Records without outer white space. Their date and score are also given typed, where readable.
SELECT *,
       if(regexp_full_match(inspection_date, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}')
              AND inspection_date >= '0001',
          try_strptime(inspection_date, '%Y-%m-%dT%H:%M:%S.%g'), NULL) AS moment,
       if(regexp_full_match(score, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
              AND isfinite(try_cast(score AS DOUBLE)),
          try_cast(score AS DOUBLE), NULL) AS given
FROM (SELECT row_id, trim(COLUMNS(* EXCLUDE (row_id)), (SELECT ws FROM white_space)) FROM inspections)
