SELECT column_name, category,
       row_number() OVER (PARTITION BY column_name ORDER BY category) - 1 AS code
FROM (UNPIVOT (SELECT * FROM deployed_features)
      ON action, boro, cuisine_description, dba, prev_violation_code, prev_critical
      INTO NAME column_name VALUE category)
GROUP BY column_name, category
