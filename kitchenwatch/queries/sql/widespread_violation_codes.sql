WITH places AS (
    SELECT violation_code, camis, count(*) AS n,
           count(*) FILTER (critical_flag = 'Critical') AS critical,
           count(DISTINCT inspection_date) AS dates
    FROM stripped_records WHERE camis IS NOT NULL GROUP BY ALL
)
SELECT violation_code, sum(n)::BIGINT AS records, sum(critical)::BIGINT AS critical_records,
       count(*) AS establishments, count(*) FILTER (dates > 1) AS repeat_establishments,
       count(*) / (SELECT count(DISTINCT camis) FROM places) AS reach,
       rank() OVER (ORDER BY count(*) DESC) AS reach_rank
FROM places
WHERE violation_code IS NOT NULL
GROUP BY violation_code
