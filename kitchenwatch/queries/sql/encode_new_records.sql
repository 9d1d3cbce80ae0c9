WITH delivered AS (
    SELECT DISTINCT update_id, coalesce(action, 'Not Yet Inspected') AS action, boro,
           coalesce(cuisine_description, 'Other') AS cuisine, dba
    FROM inspection_updates
    WHERE withdrawn IS NOT TRUE
),
mended AS (
    SELECT update_id,
           regexp_replace(trim(COLUMNS(* EXCLUDE (update_id)), (SELECT ws FROM white_space)),
                          '^(nan|NaN)$', 'N/A')
    FROM delivered
)
SELECT update_id, a.code AS action_code, b.code AS boro_code, c.code AS cuisine_code,
       d.code AS dba_code, a.code + b.code + c.code + d.code IS NOT NULL AS accepted
FROM mended
LEFT JOIN fit_encoders AS a ON a.column_name = 'action' AND a.category = action
LEFT JOIN fit_encoders AS b ON b.column_name = 'boro' AND b.category = boro
LEFT JOIN fit_encoders AS c ON c.column_name = 'cuisine_description' AND c.category = cuisine
LEFT JOIN fit_encoders AS d ON d.column_name = 'dba' AND d.category = dba
