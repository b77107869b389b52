SELECT shard, count(*) AS posts, count(*) FILTER (waiting) AS pending,
    coalesce(sum(length(concat(title, selftext)) + 2) FILTER (waiting), 0)::BIGINT AS characters,
    min(created_utc) FILTER (waiting) AS oldest_created_utc, ceil(pending / 100000)::BIGINT AS runs_needed
FROM (SELECT *, id IN (SELECT id FROM pending_crawls) AS waiting FROM latest_posts)
GROUP BY shard
