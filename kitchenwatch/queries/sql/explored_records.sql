-- The analysts' values of the records that pass the trim on code rarity.
WITH recounted AS (
    SELECT * EXCLUDE (violation_code_freq_by_camis, prev_violation_code, prev_critical)
           REPLACE (
               num_inspections + 1 AS num_inspections,
               coalesce(avg(regexp_matches(action, 'Violations were cited|Establishment')::INT)
                            OVER past, 0) AS violation_percentage)
    FROM measured_records
    WINDOW past AS (PARTITION BY camis ORDER BY inspection_date, row_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT *,
       (row_number() OVER same_code - 1) / greatest(row_number() OVER same_place - 1, 1)
           AS violation_code_freq_by_camis,
       lag(violation_code, 1, 'Unknown') OVER same_place AS prev_violation_code,
       lag(critical_flag, 1, 'Unknown') OVER same_place AS prev_critical
FROM recounted
WHERE row_id IN (SELECT row_id FROM code_rarity_trim)
WINDOW same_place AS (PARTITION BY camis ORDER BY inspection_date, row_id),
       same_code AS (PARTITION BY camis, violation_code ORDER BY inspection_date, row_id)
