SELECT * EXCLUDE (latencies), latencies[(len(latencies) + 1) // 2] AS median_ms,
    latencies[(len(latencies) * 95 + 99) // 100] AS p95_ms
FROM (
    SELECT date_trunc('hour', called_at AT TIME ZONE 'UTC') AS hour_start, analysis, count(*) AS calls,
        count(DISTINCT post_id) AS posts, count(*) FILTER (status <> 'OK') AS failed,
        count(*) FILTER (attempt > 1) AS retries,
        list(latency_ms ORDER BY latency_ms) FILTER (status = 'OK' AND latency_ms IS NOT NULL) AS latencies
    FROM calls GROUP BY 1, 2
)
