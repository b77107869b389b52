SELECT a.entity_name AS entity_a, b.entity_name AS entity_b, count(*) AS posts
FROM entries a JOIN entries b ON a.id = b.id AND a.entity_name < b.entity_name
GROUP BY a.entity_name, b.entity_name
QUALIFY count(*) * 5000 >= sum(count(*)) OVER ()
