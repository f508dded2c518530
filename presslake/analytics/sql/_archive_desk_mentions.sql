documents AS (FROM articles), ${nearest_names},
desk_mentions AS (
    SELECT matched_name AS news_desk, score
    FROM state_mentions JOIN articles USING (article_id) LEFT JOIN scores USING (article_id)
    JOIN nearest_names ON field = 'news_desk' AND raw_value = news_desk
)
