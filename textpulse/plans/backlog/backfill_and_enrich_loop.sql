SELECT p.id, score, magnitude, max(place) AS entities, arg_min(entity_name, place) AS top_entity
FROM pending_of_2017 p JOIN enriched e ON kind = 'post' AND e.id = p.id AND version = retrieved_on
GROUP BY ALL
