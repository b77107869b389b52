WITH listed AS (SELECT id, generate_subscripts(entities, 1) AS place, unnest(entities) AS e FROM answers)
SELECT id, score, magnitude, coalesce(place, 0)::INT AS place, e.name AS entity_name, e.salience::DOUBLE AS salience,
    e.sentiment.magnitude::DOUBLE AS entity_magnitude, e.sentiment.score::DOUBLE AS entity_score,
    e.metadata['wikipedia_url'] AS wikipedia, e.metadata['mid'] AS mid
FROM answers LEFT JOIN listed USING (id)
