SELECT row_id, update_id, * EXCLUDE (row_id, update_id, changed_at, withdrawn, versions)
FROM winning_updates WHERE NOT withdrawn
UNION ALL BY NAME
SELECT * FROM inspections ANTI JOIN inspection_updates USING (row_id)
