SELECT entity_name, rank() OVER (ORDER BY count(*) DESC) AS place, count(*) AS posts, avg(score) AS mean_score,
    sum(score * salience) / nullif(sum(salience), 0) AS weighted_score,
    count(*) FILTER (score >= 0.25) AS positive, count(*) FILTER (score <= -0.25) AS negative,
    2 * least(positive, negative) / count(*) AS polarization
FROM entries WHERE score BETWEEN -1 AND 1 AND salience BETWEEN 0 AND 1 GROUP BY entity_name
