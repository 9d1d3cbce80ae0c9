WITH by_grade AS (
    SELECT row_id, coalesce(given, median) AS score,
           CASE WHEN given IS NOT NULL THEN 'given'
                WHEN median IS NULL THEN 'fallback'
                WHEN band = 'all' THEN 'overall'
                ELSE 'band' END AS origin
    FROM given_scores
    LEFT JOIN band_medians
      ON band = CASE WHEN grade IS NULL OR grade IN ('N', 'Z', 'P') THEN 'all'
                     WHEN grade IN ('A', 'B', 'C') THEN grade END
)
SELECT row_id, coalesce(score, fallback) AS score, if(fallback IS NULL, NULL, origin) AS origin
FROM (SELECT *, (SELECT median(score) FROM by_grade) AS fallback FROM by_grade)
