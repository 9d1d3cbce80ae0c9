WITH steps AS (
    SELECT if(critical_flag = 'Not Applicable', 'Not Critical', critical_flag) AS flag,
           lag(flag, 1, 'Unknown') OVER (PARTITION BY camis ORDER BY inspection_date, row_id)
               AS prev_critical
    FROM dated_records
    WHERE camis IS NOT NULL AND critical_flag IS NOT NULL
)
SELECT prev_critical, flag AS critical_flag, count(*) AS records,
       count(*) / sum(count(*)) OVER (PARTITION BY prev_critical) AS share
FROM steps
GROUP BY prev_critical, flag
