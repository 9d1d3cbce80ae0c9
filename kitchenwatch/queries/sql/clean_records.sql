WITH fills AS (
    SELECT map(list(column_name), list(coalesce(commonest, 'N/A'))) AS fill FROM fill_statistics
),
filled AS (
    SELECT row_id,
           coalesce(camis, fill['camis']) AS camis,
           coalesce(dba, fill['dba']) AS dba,
           coalesce(boro, fill['boro']) AS boro,
           coalesce(zipcode, fill['zipcode']) AS zipcode,
           coalesce(cuisine_description, 'Other') AS cuisine_description,
           coalesce(inspection_date, fill['inspection_date']) AS inspection_date,
           coalesce(action, 'Not Yet Inspected') AS action,
           coalesce(violation_code, fill['violation_code']) AS violation_code,
           coalesce(critical_flag, fill['critical_flag']) AS critical_flag,
           coalesce(grade, fill['grade']) AS grade
    FROM (SELECT *, (SELECT fill FROM fills) AS fill FROM inspections)
),
mended AS (
    SELECT row_id,
           trim(regexp_replace(COLUMNS(* EXCLUDE (row_id)), '^(nan|NaN)$', 'N/A'),
                (SELECT ws FROM white_space))
    FROM filled
),
typed AS (
    SELECT *,
       if(regexp_full_match(inspection_date, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}')
              AND inspection_date >= '0001',
          try_strptime(inspection_date, '%Y-%m-%dT%H:%M:%S.%g'), NULL) AS moment
    FROM mended
)
SELECT row_id, camis, dba, boro, zipcode, cuisine_description, moment AS inspection_date, action,
       violation_code,
       if(critical_flag = 'Not Applicable', 'Not Critical', critical_flag) AS critical_flag,
       score, grade
FROM typed JOIN impute_scores USING (row_id)
WHERE moment IS NOT NULL
