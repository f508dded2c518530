CASE WHEN regexp_full_match(score, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
      AND try_cast(score AS DOUBLE) BETWEEN 0 AND 1
     THEN try_cast(score AS DOUBLE) END
