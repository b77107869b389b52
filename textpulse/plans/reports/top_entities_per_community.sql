SELECT community, (row_number() OVER (PARTITION BY community ORDER BY count(*) DESC, entity_name))::INT AS place,
    entity_name, count(*) AS posts, avg(score) AS mean_score
FROM post_entries WHERE community IS NOT NULL GROUP BY community, entity_name
QUALIFY place <= 10
