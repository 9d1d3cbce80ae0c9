SELECT CASE WHEN grade IS NULL THEN 'none'
            WHEN grade IN ('A', 'B', 'C', 'N', 'Z', 'P') THEN grade
            ELSE 'other' END AS grade_group,
       CASE WHEN given >= 28 THEN 'C' WHEN given >= 14 THEN 'B' WHEN given >= 0 THEN 'A'
            ELSE 'none' END AS score_band,
       count(*) AS records,
       count(*) / sum(count(*)) OVER (PARTITION BY grade_group) AS share
FROM given_scores
GROUP BY grade_group, score_band
