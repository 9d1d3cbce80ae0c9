SELECT row_id, camis, dba,
       (num_inspections
        BETWEEN quantile_cont(num_inspections, 0.01) OVER ()
        AND quantile_cont(num_inspections, 0.99) OVER ()) IS NOT TRUE AS by_inspections,
       (score
        BETWEEN quantile_cont(score, 0.01) OVER ()
        AND quantile_cont(score, 0.99) OVER ()) IS NOT TRUE AS by_score,
       (critical_to_non_critical_ratio
        BETWEEN quantile_cont(critical_to_non_critical_ratio, 0.01) OVER ()
        AND quantile_cont(critical_to_non_critical_ratio, 0.99) OVER ()) IS NOT TRUE AS by_ratio,
       (num_critical
        BETWEEN quantile_cont(num_critical, 0.01) OVER ()
        AND quantile_cont(num_critical, 0.99) OVER ()) IS NOT TRUE AS by_critical
FROM measured_records
QUALIFY by_inspections OR by_score OR by_ratio OR by_critical
