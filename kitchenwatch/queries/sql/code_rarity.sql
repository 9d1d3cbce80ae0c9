SELECT *, 1 / (prior_code_count + 1e-5) * exp(-1 / (prior_code_count + 1e-5)) AS violation_code_freq
FROM (SELECT row_id, violation_code,
             row_number() OVER (PARTITION BY violation_code ORDER BY inspection_date, row_id) - 1
                 AS prior_code_count
      FROM clean_records)
