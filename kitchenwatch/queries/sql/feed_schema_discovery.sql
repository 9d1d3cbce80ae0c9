WITH items AS (SELECT pull_id, unnest(objects) AS object FROM good_fetches)
SELECT entry.key AS field, count(*) FILTER (entry.type <> 'NULL') AS filled,
       (SELECT count(*) FROM items) - filled AS missing,
       count(*) FILTER (entry.type NOT IN ('NULL', 'VARCHAR')) AS non_string,
       count(DISTINCT pull_id) FILTER (entry.type <> 'NULL') AS pulls
FROM items, json_each(object) AS entry
GROUP BY entry.key
