SELECT row_id, ln(1 + violation_code_freq) AS log_freq,
       ln(1 + violation_code_freq_by_camis) AS log_share,
       violation_code_freq / nullif(max(violation_code_freq) OVER (), 0) AS scaled_freq
FROM measured_records
