WITH documents AS (FROM articles), ${nearest_names}
FROM nearest_names
