WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY dba ORDER BY inspection_date DESC, row_id DESC)
           AS recency
    FROM deployed_features
),
voted AS (
    SELECT *,
           count(action) FILTER (recency <= 10)
               OVER (PARTITION BY dba, action) AS action_votes,
           count(boro) FILTER (recency <= 10)
               OVER (PARTITION BY dba, boro) AS boro_votes,
           count(cuisine_description) FILTER (recency <= 10)
               OVER (PARTITION BY dba, cuisine_description) AS cuisine_description_votes,
           count(prev_violation_code) FILTER (recency <= 10)
               OVER (PARTITION BY dba, prev_violation_code) AS prev_violation_code_votes,
           count(prev_critical) FILTER (recency <= 10)
               OVER (PARTITION BY dba, prev_critical) AS prev_critical_votes
    FROM ranked
)
SELECT dba, count(*) AS num_records,
       0.6 * arg_min(score, recency)::DOUBLE
           + 0.4 * avg(score) AS score,
       first(action ORDER BY action_votes DESC, action)
           AS action,
       0.6 * arg_min(num_inspections, recency)::DOUBLE
           + 0.4 * avg(num_inspections) AS num_inspections,
       0.6 * arg_min(violation_percentage, recency)::DOUBLE
           + 0.4 * avg(violation_percentage) AS violation_percentage,
       0.6 * arg_min(inspection_year, recency)::DOUBLE
           + 0.4 * avg(inspection_year) AS inspection_year,
       0.6 * arg_min(inspection_month, recency)::DOUBLE
           + 0.4 * avg(inspection_month) AS inspection_month,
       0.6 * arg_min(percentage_critical, recency)::DOUBLE
           + 0.4 * avg(percentage_critical) AS percentage_critical,
       0.6 * arg_min(percentage_not_critical, recency)::DOUBLE
           + 0.4 * avg(percentage_not_critical) AS percentage_not_critical,
       0.6 * arg_min(critical_to_non_critical_ratio, recency)::DOUBLE
           + 0.4 * avg(critical_to_non_critical_ratio) AS critical_to_non_critical_ratio,
       first(boro ORDER BY boro_votes DESC, boro)
           AS boro,
       first(cuisine_description ORDER BY cuisine_description_votes DESC, cuisine_description)
           AS cuisine_description,
       first(prev_violation_code ORDER BY prev_violation_code_votes DESC, prev_violation_code)
           AS prev_violation_code,
       first(prev_critical ORDER BY prev_critical_votes DESC, prev_critical)
           AS prev_critical,
       0.6 * arg_min(violation_code_freq, recency)::DOUBLE
           + 0.4 * avg(violation_code_freq) AS violation_code_freq,
       0.6 * arg_min(violation_code_freq_by_camis, recency)::DOUBLE
           + 0.4 * avg(violation_code_freq_by_camis) AS violation_code_freq_by_camis
FROM voted
GROUP BY dba
