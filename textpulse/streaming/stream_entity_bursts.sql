WITH marked AS (
    SELECT *, publish_time - lag(publish_time) OVER (PARTITION BY entity_name ORDER BY publish_time, message_id)
        > INTERVAL 30 MINUTES AS opens
    FROM message_entities
), counted AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY entity_name ORDER BY publish_time, message_id) AS burst
    FROM marked
)
SELECT entity_name, min(publish_time) AS first_time, max(publish_time) AS last_time, count(*) AS messages,
    sum(net) / (4 * sum(mentions)) AS score
FROM counted GROUP BY entity_name, burst
