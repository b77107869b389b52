WITH bodies AS (SELECT id, retrieved_on, concat(title, chr(10), chr(10), selftext) AS body FROM latest_posts),
lenders AS (
    SELECT * FROM bodies JOIN usable_results USING (id) WHERE retrieved_on <= epoch(loaded_at)
    QUALIFY row_number() OVER (PARTITION BY body ORDER BY insert_id DESC) = 1
)
SELECT b.id, l.id AS copied_from, score, magnitude, coalesce(len(entity), 0)::INT AS entities
FROM bodies b JOIN lenders l USING (body)
WHERE b.id NOT IN (SELECT id FROM latest_results)
