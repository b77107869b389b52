WITH lags AS (
    SELECT message_id, publish_time, (min(epoch_us(loaded_at)) - epoch_us(publish_time)) // 1000 AS lag_ms
    FROM accepted m LEFT JOIN scored_posts s ON s.id = m.id AND epoch_us(loaded_at) >= epoch_us(publish_time)
    GROUP BY message_id, publish_time
)
SELECT date_trunc('hour', publish_time) AS hour_start, count(*) AS messages, count(*) - count(lag_ms) AS unanswered,
    list_sort(list(lag_ms))[(count(lag_ms) + 1) // 2] AS median_lag_ms, max(lag_ms) AS max_lag_ms
FROM lags GROUP BY 1
