WITH days AS (
    SELECT entity_name, created_day, count(*) AS posts, avg(score) AS mean_score
    FROM post_entries WHERE created_day IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT d.*, coalesce(sum(w.posts), 0)::BIGINT AS prior_posts
    FROM days d
    LEFT JOIN days w ON w.entity_name = d.entity_name AND w.created_day BETWEEN d.created_day - 7 AND d.created_day - 1
    GROUP BY ALL
)
SELECT created_day,
    (row_number() OVER (PARTITION BY created_day ORDER BY 7 * posts - prior_posts DESC, entity_name))::INT AS place,
    entity_name, posts, prior_posts, 7 * posts - prior_posts AS rise, mean_score
FROM compared WHERE 7 * posts > prior_posts
QUALIFY place <= 10
