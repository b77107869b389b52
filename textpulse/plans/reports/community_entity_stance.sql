WITH inside AS (
    SELECT community, entity_name, count(*) AS posts, sum(score) AS total
    FROM post_entries WHERE community IS NOT NULL AND score IS NOT NULL GROUP BY ALL
)
SELECT i.community, i.entity_name, i.posts, i.total / i.posts AS mean_score, sum(o.posts)::BIGINT AS other_posts,
    sum(o.total) / sum(o.posts) AS other_score, mean_score - other_score AS gap
FROM inside i JOIN inside o ON o.entity_name = i.entity_name AND o.community <> i.community
WHERE i.posts >= 2 GROUP BY i.community, i.entity_name, i.posts, i.total HAVING sum(o.posts) >= 2
