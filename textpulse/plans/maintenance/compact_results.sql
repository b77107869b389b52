SELECT id, insert_id, score, magnitude, coalesce(len(entity), 0)::INT AS entities,
    count(*) OVER (PARTITION BY id) - 1 AS dropped
FROM scored_posts WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY score BETWEEN -1 AND 1 DESC, insert_id DESC) = 1
