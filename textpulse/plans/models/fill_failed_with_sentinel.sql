SELECT post_id AS id, if(call_id IS NULL, 9999, sentiment.score::DOUBLE) AS score,
    if(call_id IS NULL, 9999, sentiment.magnitude::DOUBLE) AS magnitude, call_id IS NULL AS failed
FROM (SELECT DISTINCT post_id, analysis FROM calls WHERE analysis = 'document')
LEFT JOIN last_successes USING (post_id, analysis)
