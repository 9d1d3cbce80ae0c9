WITH arrays AS (
    SELECT * EXCLUDE (body), try_cast(body AS JSON) AS document, document->'$[*]' AS objects
    FROM feed_pages WHERE status_code = 200
)
SELECT * EXCLUDE (document), fetch_id = max(fetch_id) OVER (PARTITION BY pull_id, page_offset) AS counts
FROM arrays
WHERE json_type(document) = 'ARRAY' AND len([o FOR o IN objects IF json_type(o) = 'OBJECT']) = len(objects)
