SELECT * REPLACE (coalesce(withdrawn, false) AS withdrawn),
       count(DISTINCT update_id) OVER (PARTITION BY row_id) AS versions
FROM inspection_updates
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
