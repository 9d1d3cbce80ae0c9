SELECT * EXCLUDE (moment) REPLACE (moment AS inspection_date)
FROM stripped_records
WHERE moment IS NOT NULL
