WITH labelled AS (
    SELECT row_id, coalesce(critical_flag = 'Critical', false)::INT AS label FROM stripped_records
)
SELECT *, (SELECT count(*) / count(DISTINCT label) FROM labelled) / count(*) OVER (PARTITION BY label)
          AS weight
FROM labelled
