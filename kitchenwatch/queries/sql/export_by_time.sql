SELECT row_id, row_number() OVER (ORDER BY s.inspection_date NULLS LAST, row_id) AS sort_position,
       s.inspection_date, raw.camis
FROM inspections AS raw JOIN stripped_records AS s USING (row_id)
