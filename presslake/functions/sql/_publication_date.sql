CASE WHEN regexp_matches(pub_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND pub_date NOT LIKE '0000%'
     THEN try_cast(left(pub_date, 10) AS DATE) END
