WITH counted AS (SELECT *, count(*) OVER (PARTITION BY entity_name) AS holders FROM entries)
SELECT a.entity_name AS entity_a, b.entity_name AS entity_b, count(*) AS posts,
    count(*) * (SELECT count(DISTINCT id) FROM entries) / (a.holders * b.holders) AS lift,
    count(*) FILTER (
        a.score BETWEEN 0.25 AND 1 AND b.score BETWEEN -1 AND -0.25
        OR b.score BETWEEN 0.25 AND 1 AND a.score BETWEEN -1 AND -0.25
    ) AS opposed
FROM counted a JOIN counted b ON a.id = b.id AND a.entity_name < b.entity_name
GROUP BY a.entity_name, b.entity_name, a.holders, b.holders HAVING count(*) >= 2
