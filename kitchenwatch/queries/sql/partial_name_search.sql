WITH stored AS (
    SELECT DISTINCT dba, upper(replace(dba, 'ß', 'SS')) AS folded
    FROM stripped_records WHERE dba IS NOT NULL
),
terms AS (
    SELECT term, count(*) AS requests
    FROM typed_names WHERE term <> '' AND term NOT IN (SELECT folded FROM stored) GROUP BY term
)
SELECT term, requests, count(dba) AS matches, min(dba) AS first_match
FROM terms LEFT JOIN stored ON contains(folded, term)
GROUP BY ALL
