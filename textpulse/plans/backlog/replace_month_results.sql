SELECT id, shard, score, magnitude FROM latest_posts JOIN latest_results USING (id) WHERE shard <> '2017_04'
UNION ALL
SELECT id, shard, score, magnitude FROM latest_posts JOIN crawl_scores USING (id, retrieved_on) WHERE shard = '2017_04'
