WITH runs AS (
    SELECT *, count(*) FILTER (net >= 0) OVER (PARTITION BY entity_name ORDER BY publish_time, message_id) AS run
    FROM message_entities
)
SELECT entity_name, message_id, id, publish_time FROM runs WHERE net < 0
QUALIFY row_number() OVER (PARTITION BY entity_name, run ORDER BY publish_time, message_id) = 3
