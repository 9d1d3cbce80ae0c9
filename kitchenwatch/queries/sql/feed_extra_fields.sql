WITH items AS (
    SELECT pull_id, page_offset, generate_subscripts(objects, 1) - 1 AS item, unnest(objects) AS object
    FROM reached_pages
)
SELECT pull_id, page_offset, item, entry.key AS field, entry.value->>'$' AS value
FROM items, json_each(object) AS entry
WHERE entry.type <> 'NULL'
  AND entry.key NOT IN ('camis', 'dba', 'boro', 'zipcode', 'cuisine_description', 'inspection_date',
                        'action', 'violation_code', 'critical_flag', 'score', 'grade')
