SELECT request_id, name,
       CASE WHEN coalesce(term, '') = '' THEN 'blank'
            WHEN term IN (SELECT dba FROM deployed_features) THEN 'padding'
            WHEN term IN (SELECT upper(replace(dba, 'ß', 'SS')) FROM deployed_features)
                THEN 'stored_case'
            WHEN term IN (SELECT upper(replace(dba, 'ß', 'SS')) FROM clean_records) THEN 'trimmed'
            ELSE 'unknown' END AS reason
FROM typed_names ANTI JOIN deployed_features ON lookup_name = dba
