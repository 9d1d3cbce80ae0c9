SELECT row_id, dba,
       row_number() OVER (PARTITION BY dba ORDER BY inspection_date DESC, row_id DESC) = 1
           AS is_test,
       row_number() OVER (PARTITION BY dba ORDER BY camis DESC, inspection_date DESC, row_id DESC) = 1
           AS is_test_by_camis
FROM dated_records
WHERE dba IS NOT NULL AND camis IS NOT NULL
