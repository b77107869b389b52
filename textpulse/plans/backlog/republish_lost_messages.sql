SELECT * FROM (
    SELECT id, message_id, publish_time, title, selftext, count(*) OVER (PARTITION BY id) AS times_sent
    FROM accepted QUALIFY row_number() OVER (PARTITION BY id ORDER BY publish_time DESC, message_id DESC) = 1
) m
WHERE NOT EXISTS (SELECT 1 FROM scored_posts s WHERE s.id = m.id AND loaded_at AT TIME ZONE 'UTC' >= publish_time)
