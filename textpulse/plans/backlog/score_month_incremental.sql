SELECT id, score, magnitude
FROM (SELECT id, max(retrieved_on) AS retrieved_on FROM pending_crawls WHERE shard = '2017_04' GROUP BY id)
JOIN crawl_scores USING (id, retrieved_on)
ORDER BY id LIMIT 100000
