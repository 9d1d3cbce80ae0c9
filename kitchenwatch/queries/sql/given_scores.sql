SELECT *,
       if(regexp_full_match(score, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
              AND isfinite(try_cast(score AS DOUBLE)),
          try_cast(score AS DOUBLE), NULL) AS given
FROM inspections
