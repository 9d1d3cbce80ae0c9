WITH checked AS (
    SELECT row_id, unnest([
        {problem: 'no_camis', raw_value: raw.camis, fails: coalesce(s.camis, '') = ''},
        {problem: 'no_name', raw_value: raw.dba, fails: coalesce(s.dba, '') = ''},
        {problem: 'no_date', raw_value: raw.inspection_date,
         fails: coalesce(s.inspection_date, '') = ''},
        {problem: 'bad_date', raw_value: raw.inspection_date,
         fails: s.inspection_date <> '' AND moment IS NULL},
        {problem: 'bad_score', raw_value: raw.score, fails: s.score IS NOT NULL AND given IS NULL},
        {problem: 'unknown_flag', raw_value: raw.critical_flag,
         fails: coalesce(s.critical_flag, '') NOT IN ('Critical', 'Not Critical', 'Not Applicable')},
        {problem: 'unknown_grade', raw_value: raw.grade,
         fails: s.grade NOT IN ('A', 'B', 'C', 'N', 'Z', 'P')}
    ], recursive := true)
    FROM inspections AS raw JOIN stripped_records AS s USING (row_id)
)
SELECT row_id, problem, raw_value FROM checked WHERE fails
