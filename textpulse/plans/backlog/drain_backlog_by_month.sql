WITH first_seen AS (
    SELECT * FROM pending_crawls QUALIFY row_number() OVER (PARTITION BY id ORDER BY shard, retrieved_on DESC) = 1
), sliced AS (
    SELECT *, (row_number() OVER (PARTITION BY shard ORDER BY id) - 1) // 100000 AS slice FROM first_seen
)
SELECT id, shard, (dense_rank() OVER (ORDER BY shard, slice))::INT AS run_no, score, magnitude
FROM sliced JOIN crawl_scores USING (id, retrieved_on)
