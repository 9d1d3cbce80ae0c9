-- Each request once. DuckDB maps case one letter to one, so the sharp s is spelt out first.
SELECT DISTINCT *, upper(replace(name, 'ß', 'SS')) AS lookup_name,
       trim(lookup_name, (SELECT ws FROM white_space)) AS term
FROM name_requests
