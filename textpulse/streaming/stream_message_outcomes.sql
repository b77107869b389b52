SELECT date_trunc('hour', publish_time) AS hour_start, outcome, sum(times)::BIGINT AS deliveries, count(*) AS messages,
    sum(coalesce(octet_length(payload), 0))::BIGINT AS payload_bytes
FROM decoded JOIN (SELECT message_id, count(*) AS times FROM topic_messages GROUP BY message_id) USING (message_id)
GROUP BY 1, 2
