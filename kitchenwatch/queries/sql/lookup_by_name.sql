SELECT row_id, s.dba, raw.camis, raw.inspection_date, raw.violation_code, raw.critical_flag, requests
FROM inspections AS raw
JOIN stripped_records AS s USING (row_id)
JOIN (SELECT lookup_name, count(*) AS requests FROM typed_names GROUP BY ALL) ON lookup_name = s.dba
