WITH last_of_name AS (
    SELECT insert_id, arg_max(element, place) AS e,
        row_number() OVER (PARTITION BY insert_id ORDER BY name) AS name_place
    FROM (SELECT *, element.name AS name FROM elements) WHERE name IS NOT NULL GROUP BY insert_id, name
)
SELECT id, score, magnitude, coalesce(name_place, 0)::INT AS place, e.name AS entity_name, e.salience AS salience,
    e.magnitude AS entity_magnitude, e.score AS entity_score, e.wikipedia AS wikipedia_url, e.mid AS mid
FROM latest_results LEFT JOIN last_of_name USING (insert_id)
