SELECT band, count(given) AS scored_rows, median(given) AS median
FROM (VALUES ('all', '-inf'::DOUBLE, 'inf'::DOUBLE), ('A', 0, 14), ('B', 14, 27), ('C', 27, 'inf'))
     AS bands(band, low, high)
LEFT JOIN given_scores ON given >= low AND given < high
GROUP BY band
