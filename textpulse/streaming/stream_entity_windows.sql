SELECT window_start, entity_name, count(*) AS messages, sum(m.mentions)::BIGINT AS mentions,
    sum(net) / (4 * sum(m.mentions)) AS score
FROM (
    SELECT *, time_bucket(INTERVAL 2 HOURS, publish_time) - to_hours(unnest([0, 2, 4])) AS window_start
    FROM message_entities
) m
GROUP BY window_start, entity_name
