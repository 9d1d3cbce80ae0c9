SELECT dba, row_number() OVER (ORDER BY dba) AS sort_position, count(*) AS num_records
FROM deployed_features
GROUP BY dba
