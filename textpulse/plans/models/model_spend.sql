WITH paid AS (
    SELECT coalesce(community, '(none)') AS community, post_id AS id,
        (length(concat(title, selftext)) + 2 + 999) // 1000 AS price,
        call_id IN (SELECT call_id FROM last_successes) AND post_id IN (SELECT id FROM answers) AS used
    FROM calls LEFT JOIN latest_posts ON latest_posts.id = post_id WHERE status = 'OK'
)
SELECT community, count(DISTINCT id) AS posts, count(*) AS paid_calls, sum(price)::BIGINT AS units,
    sum(if(used, 0, price))::BIGINT AS wasted_units
FROM paid GROUP BY community
