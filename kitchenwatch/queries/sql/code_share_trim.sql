SELECT row_id, camis, violation_code_freq_by_camis,
       quantile_cont(violation_code_freq_by_camis, 0.01) OVER () AS low,
       quantile_cont(violation_code_freq_by_camis, 0.99) OVER () AS high
FROM previous_codes
QUALIFY violation_code_freq_by_camis BETWEEN low AND high
