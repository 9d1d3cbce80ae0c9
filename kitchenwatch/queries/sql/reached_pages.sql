WITH linked AS (
    SELECT *, page_offset = lag(page_offset + page_limit, 1, 0) OVER by_offset
              AND lag(len(objects), 1, 1) OVER by_offset > 0 AS follows
    FROM good_fetches
    WHERE counts
    WINDOW by_offset AS (PARTITION BY pull_id ORDER BY page_offset)
)
SELECT *, bool_or(len(objects) = 0) OVER (PARTITION BY pull_id) AS pull_complete
FROM (SELECT * FROM linked QUALIFY bool_and(follows) OVER (PARTITION BY pull_id ORDER BY page_offset))
