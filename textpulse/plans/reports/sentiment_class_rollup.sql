WITH levels AS (
    SELECT 'community' AS grain, shard, coalesce(community, '(none)') AS community, score, magnitude FROM analysed
    UNION ALL SELECT 'shard', shard, '(all)', score, magnitude FROM analysed
    UNION ALL SELECT 'total', '(all)', '(all)', score, magnitude FROM analysed
)
SELECT grain, shard, community, count(*) AS posts,
    count(*) FILTER (score >= 0.25) AS positive, count(*) FILTER (score <= -0.25) AS negative,
    count(*) FILTER (abs(score) < 0.25 AND magnitude >= 1) AS mixed, posts - positive - negative - mixed AS neutral
FROM levels GROUP BY grain, shard, community
