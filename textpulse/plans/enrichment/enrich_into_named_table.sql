WITH analysed AS (
    SELECT kind, version, id, score, magnitude, max(place)::INT AS entities FROM enriched GROUP BY ALL
), after_stream AS (
    SELECT id, score, magnitude, coalesce(len(entity), 0)::INT AS entities FROM scored_posts
    UNION ALL
    SELECT id, score, magnitude, entities FROM analysed WHERE kind = 'message'
), lacking AS (
    SELECT id, retrieved_on AS version FROM latest_posts ANTI JOIN after_stream USING (id)
)
SELECT * FROM after_stream
UNION ALL
SELECT id, score, magnitude, entities FROM analysed JOIN lacking USING (id, version) WHERE kind = 'post'
