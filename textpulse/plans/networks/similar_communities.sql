WITH cells AS (
    SELECT *, sqrt(sum(posts * posts) OVER (PARTITION BY community)) AS norm
    FROM (
        SELECT community, element.mid AS mid, count(DISTINCT insert_id) AS posts
        FROM analysed JOIN elements USING (insert_id)
        WHERE community IS NOT NULL AND element.mid IS NOT NULL GROUP BY 1, 2
    )
), pairs AS (
    SELECT a.community, b.community AS neighbor, sum(a.posts * b.posts) / (a.norm * b.norm) AS cosine,
        count(*) AS shared
    FROM cells a JOIN cells b ON a.mid = b.mid AND a.community <> b.community
    GROUP BY a.community, b.community, a.norm, b.norm
)
SELECT community, (row_number() OVER (PARTITION BY community ORDER BY round(cosine, 9) DESC, neighbor))::INT AS place,
    neighbor, cosine, shared
FROM pairs
QUALIFY place <= 5
