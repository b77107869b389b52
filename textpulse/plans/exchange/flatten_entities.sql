SELECT insert_id, id, place, element.name AS entity_name, element.salience, element.magnitude, element.score,
    element.wikipedia, element.mid
FROM elements
