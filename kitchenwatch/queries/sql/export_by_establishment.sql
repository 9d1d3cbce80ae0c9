SELECT row_id,
       row_number() OVER (ORDER BY camis NULLS LAST, inspection_date NULLS LAST, row_id)
           AS sort_position,
       camis, inspection_date
FROM stripped_records
