WITH days AS (
    SELECT entity_name, created_day, count(*) AS posts, sum(score) AS total
    FROM post_entries WHERE score IS NOT NULL GROUP BY ALL
)
SELECT d.entity_name, d.created_day, d.posts, sum(w.posts)::BIGINT AS posts_7d,
    sum(w.total) / sum(w.posts) AS mean_score_7d
FROM days d JOIN days w ON w.entity_name = d.entity_name AND w.created_day BETWEEN d.created_day - 6 AND d.created_day
GROUP BY ALL
