SELECT DISTINCT message_id, id, attribute_key, attributes[attribute_key] AS attribute_value, payload_value
FROM (
    SELECT *, unnest(['id', 'title', 'selftext']) AS attribute_key, unnest([id, title, selftext]) AS payload_value
    FROM accepted
) JOIN topic_messages USING (message_id)
WHERE attribute_value IS NOT NULL AND attribute_value IS DISTINCT FROM payload_value
