WITH encoded AS (
    SELECT row_id,
           row_number() OVER (PARTITION BY dba ORDER BY camis DESC, inspection_date DESC, row_id DESC)
               = 1 AS is_test,
           score,
           num_inspections,
           violation_percentage,
           inspection_year,
           inspection_month,
           percentage_critical,
           percentage_not_critical,
           critical_to_non_critical_ratio,
           dense_rank() OVER (ORDER BY boro) - 1 AS boro,
           dense_rank() OVER (ORDER BY cuisine_description) - 1 AS cuisine_description,
           dense_rank() OVER (ORDER BY dba) - 1 AS dba,
           dense_rank() OVER (ORDER BY zipcode) - 1 AS zipcode,
           dense_rank() OVER (ORDER BY prev_violation_code) - 1 AS prev_violation_code,
           dense_rank() OVER (ORDER BY prev_critical) - 1 AS prev_critical,
           violation_code_freq,
           violation_code_freq_by_camis
    FROM exploration_features
)
SELECT row_id, is_test,
       (COLUMNS(* EXCLUDE (row_id, is_test))
        - avg(COLUMNS(* EXCLUDE (row_id, is_test))) FILTER (NOT is_test) OVER ())
       / coalesce(nullif(stddev_pop(COLUMNS(* EXCLUDE (row_id, is_test))) FILTER (NOT is_test) OVER (),
                         0), 1)
FROM encoded
