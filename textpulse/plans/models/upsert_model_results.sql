SELECT id, if(id IN (SELECT id FROM latest_results), 'updated', 'inserted') AS outcome, score, magnitude,
    coalesce(len(entities), 0)::INT AS entities
FROM answers
UNION ALL
SELECT id, 'kept', score, magnitude, coalesce(len(entity), 0)::INT FROM latest_results ANTI JOIN answers USING (id)
