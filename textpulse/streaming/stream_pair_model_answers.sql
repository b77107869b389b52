SELECT d.call_id AS document_call_id, e.call_id AS entity_call_id, post_id, d.sentiment.score::DOUBLE AS score,
    d.sentiment.magnitude::DOUBLE AS magnitude, coalesce(len(e.entities), 0)::INT AS entities
FROM calls d JOIN calls e USING (post_id, attempt, status)
WHERE status = 'OK' AND d.analysis = 'document' AND e.analysis = 'entity'
    AND epoch_us(e.called_at) - epoch_us(d.called_at) BETWEEN 0 AND 60000000
