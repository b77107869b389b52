WITH toned AS (
    SELECT id, post_id, parent_id,
        CASE WHEN net > 0 THEN 'positive' WHEN net < 0 THEN 'negative' ELSE 'neutral' END AS tone
    FROM comment_tallies
)
SELECT community, parent.tone AS parent_tone, reply.tone AS reply_tone, count(*) AS replies,
    count(*) / sum(count(*)) OVER (PARTITION BY community, parent.tone) AS reply_share
FROM toned reply
JOIN toned parent ON parent.id = reply.parent_id AND parent.id <> reply.id
JOIN latest_posts p ON p.id = reply.post_id
WHERE community IS NOT NULL GROUP BY community, parent.tone, reply.tone
