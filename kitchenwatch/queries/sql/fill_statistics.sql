WITH counts AS (
    SELECT column_name, category, count(*) AS n
    FROM (UNPIVOT inspections
          ON camis, dba, boro, zipcode, cuisine_description, inspection_date, action,
             violation_code, critical_flag, grade
          INTO NAME column_name VALUE category)
    GROUP BY ALL
)
SELECT column_name, coalesce(sum(n), 0)::BIGINT AS present_rows,
       (SELECT count(*) FROM inspections) - present_rows AS missing_rows,
       NULL::DOUBLE AS median,
       first(category ORDER BY n DESC, category) AS commonest, max(n) AS commonest_rows
FROM (SELECT unnest(['camis', 'dba', 'boro', 'zipcode', 'cuisine_description', 'inspection_date',
                     'action', 'violation_code', 'critical_flag', 'grade']) AS column_name)
LEFT JOIN counts USING (column_name)
GROUP BY column_name
UNION ALL
SELECT 'score', count(given), count(*) - count(given), median(given), NULL, NULL FROM given_scores
