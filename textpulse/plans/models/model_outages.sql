WITH counted AS (
    SELECT *, date_trunc('minute', called_at AT TIME ZONE 'UTC') AS minute_start
    FROM calls WHERE status <> 'INVALID_ARGUMENT'
), bad AS (
    SELECT minute_start, epoch(minute_start) - 60 * row_number() OVER (ORDER BY minute_start) AS outage
    FROM counted GROUP BY minute_start HAVING count(*) >= 3 AND 2 * count(*) FILTER (status <> 'OK') > count(*)
)
SELECT min(minute_start) AS start_time, max(minute_start) + INTERVAL 1 MINUTE AS end_time, count(*) AS failed_calls,
    count(DISTINCT post_id) AS posts, count(DISTINCT post_id) FILTER (attempt >= 40) AS exhausted_posts
FROM counted JOIN bad USING (minute_start) WHERE status <> 'OK' GROUP BY outage
