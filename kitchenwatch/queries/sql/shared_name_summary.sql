WITH places AS (
    SELECT dba, camis, count(*) AS n, count(*) FILTER (critical_flag = 'Critical') AS critical
    FROM stripped_records WHERE dba IS NOT NULL AND camis IS NOT NULL GROUP BY ALL
)
SELECT dba, count(*) AS establishments, sum(n)::BIGINT AS records,
       sum(critical) / sum(n) AS critical_rate, min(critical / n) AS lowest_rate,
       max(critical / n) AS highest_rate, first(camis ORDER BY critical / n DESC, camis) AS worst_camis
FROM places
GROUP BY dba
HAVING count(*) > 1
