WITH failures AS (
    SELECT post_id AS id,
        CASE
            WHEN bool_or(contains(error_text, 'is not supported')) THEN 'unsupported_language'
            WHEN max(attempt) >= 40 THEN 'retries_exhausted'
            WHEN bool_or(status <> 'OK') THEN 'failed'
            ELSE 'incomplete'
        END AS reason,
        max(attempt) AS attempts,
        first(error_text ORDER BY call_id DESC) FILTER (status <> 'OK') AS last_error
    FROM calls WHERE post_id NOT IN (SELECT id FROM answers) GROUP BY post_id
)
SELECT * FROM failures
LEFT JOIN (SELECT id, concat(title, chr(10), chr(10), selftext) AS payload FROM latest_posts) USING (id)
