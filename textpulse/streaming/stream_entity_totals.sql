WITH newest AS (
    SELECT message_id FROM accepted
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY publish_time DESC, message_id DESC) = 1
)
SELECT entity_name, count(*) AS posts, sum(m.mentions)::BIGINT AS mentions, sum(net) / (4 * sum(m.mentions)) AS score,
    sum(gross) / 4 AS magnitude
FROM message_entities m JOIN newest USING (message_id) GROUP BY entity_name
