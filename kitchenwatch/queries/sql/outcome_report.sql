WITH bars AS (
    SELECT critical_flag, unnest([
        {chart: 'borough', category: boro, outcome: 'all'},
        {chart: 'year', category: inspection_year::VARCHAR, outcome: 'all'},
        {chart: 'month', category: inspection_month::VARCHAR, outcome: 'all'},
        {chart: 'month_outcome', category: inspection_month::VARCHAR, outcome: critical_flag},
        {chart: 'transition', category: prev_critical, outcome: critical_flag}
    ], recursive := true)
    FROM exploration_features
)
SELECT chart, category, outcome, count(*) AS records,
       count(*) FILTER (critical_flag = 'Critical') AS critical_records,
       critical_records / records AS critical_rate
FROM bars
GROUP BY chart, category, outcome
