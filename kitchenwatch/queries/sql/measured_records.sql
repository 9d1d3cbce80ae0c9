-- Every cleaned record with all deployed values, untrimmed.
SELECT *
FROM clean_records
JOIN establishment_history USING (row_id, camis)
JOIN code_rarity USING (row_id, violation_code)
JOIN previous_codes USING (row_id, camis)
