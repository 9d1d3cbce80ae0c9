WITH visits AS (
    SELECT camis, inspection_date::DATE AS day,
           if(bool_or(critical_flag = 'Critical'), 'Critical', 'Not Critical') AS outcome
    FROM dated_records
    WHERE camis IS NOT NULL AND year(inspection_date) > 1900
    GROUP BY ALL
),
steps AS (
    SELECT lag(outcome, 1, 'Unknown') OVER by_day AS prev_outcome, outcome,
           day - lag(day) OVER by_day AS gap
    FROM visits
    WINDOW by_day AS (PARTITION BY camis ORDER BY day)
)
SELECT prev_outcome, outcome, count(*) AS visits, avg(gap) AS mean_gap_days FROM steps GROUP BY ALL
