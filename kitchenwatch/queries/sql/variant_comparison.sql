WITH features AS (
    SELECT unnest(['score', 'num_inspections', 'violation_percentage', 'inspection_year',
                   'inspection_month', 'percentage_critical', 'percentage_not_critical',
                   'critical_to_non_critical_ratio', 'violation_code_freq',
                   'violation_code_freq_by_camis']) AS feature, true AS is_number
    UNION ALL
    SELECT unnest(['boro', 'cuisine_description', 'dba', 'prev_violation_code', 'prev_critical']),
           false
),
pairs AS (
    SELECT d.row_id IS NOT NULL AS deployed, e.row_id IS NOT NULL AS explored,
           to_json(d) AS first, to_json(e) AS second
    FROM deployed_features AS d FULL JOIN exploration_features AS e ON d.row_id = e.row_id
),
compared AS (
    SELECT *, first->>feature AS a, second->>feature AS b,
           if(is_number, abs(a::DOUBLE - b::DOUBLE), (a <> b)::INT) AS gap
    FROM features LEFT JOIN pairs ON true
)
SELECT feature, count(*) FILTER (deployed AND explored) AS shared_rows,
       count(*) FILTER (NOT explored) AS only_deployed,
       count(*) FILTER (NOT deployed) AS only_exploration,
       count(*) FILTER (gap > 1e-12) AS differing_rows,
       if(is_number, coalesce(max(gap) FILTER (gap > 1e-12), 0), NULL) AS largest_gap
FROM compared
GROUP BY feature, is_number
