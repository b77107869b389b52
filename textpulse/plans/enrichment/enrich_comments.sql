SELECT id, post_id, score, magnitude, (max(place) OVER (PARTITION BY id))::INT AS entities,
    entity_name AS top_entity, salience AS top_salience, entity_score AS top_score
FROM enriched JOIN latest_comments USING (id)
WHERE kind = 'comment'
QUALIFY place <= 1
