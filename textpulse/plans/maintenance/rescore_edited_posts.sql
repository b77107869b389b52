WITH scored_versions AS (
    SELECT id, score AS old_score, title, selftext
    FROM posts JOIN latest_results USING (id) WHERE retrieved_on * 1000000 <= epoch_us(loaded_at)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) = 1
)
SELECT id, old_score, score, magnitude
FROM scored_versions s JOIN latest_posts p USING (id) JOIN crawl_scores USING (id, retrieved_on)
WHERE s.title IS DISTINCT FROM p.title OR s.selftext IS DISTINCT FROM p.selftext
