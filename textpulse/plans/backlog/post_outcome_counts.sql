SELECT shard, outcome, count(*) AS posts
FROM (
    SELECT shard, CASE
        WHEN id IN (SELECT id FROM latest_results WHERE score = 9999) THEN 'marked_failed'
        WHEN id IN (SELECT id FROM latest_results) THEN 'scored'
        WHEN id IN (SELECT id FROM answers) THEN 'answered'
        WHEN id IN (SELECT post_id FROM calls WHERE contains(error_text, 'is not supported')) THEN 'skipped'
        WHEN id IN (SELECT post_id FROM calls) THEN 'failed'
        WHEN id IN (SELECT id FROM accepted) THEN 'published'
        ELSE 'untouched'
    END AS outcome
    FROM latest_posts
)
GROUP BY ALL
