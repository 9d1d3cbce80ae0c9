SELECT row_id, inspection_date,
       score,
       dense_rank() OVER (ORDER BY action) - 1 AS action,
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
       dense_rank() OVER (ORDER BY prev_violation_code) - 1 AS prev_violation_code,
       dense_rank() OVER (ORDER BY prev_critical) - 1 AS prev_critical,
       violation_code_freq,
       violation_code_freq_by_camis,
       (critical_flag = 'Critical')::INT AS label
FROM deployed_features
