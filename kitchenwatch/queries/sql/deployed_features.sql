SELECT row_id, camis, inspection_date, score,
       if(action IN ('nan', 'NaN'), 'N/A', action) AS action,
       num_inspections, violation_percentage, inspection_year, inspection_month,
       percentage_critical, percentage_not_critical, critical_to_non_critical_ratio,
       if(boro IN ('nan', 'NaN'), 'N/A', boro) AS boro,
       if(cuisine_description IN ('nan', 'NaN'), 'N/A', cuisine_description)
           AS cuisine_description,
       if(dba IN ('nan', 'NaN'), 'N/A', dba) AS dba,
       if(prev_violation_code IN ('nan', 'NaN'), 'N/A', prev_violation_code)
           AS prev_violation_code,
       if(prev_critical IN ('nan', 'NaN'), 'N/A', prev_critical) AS prev_critical,
       violation_code_freq, violation_code_freq_by_camis,
       if(critical_flag IN ('nan', 'NaN'), 'N/A', critical_flag) AS critical_flag
FROM measured_records ANTI JOIN trimmed_outliers USING (row_id)
