SELECT term, count(token) AS hits, count(*) FILTER (t.negated) AS negated, count(DISTINCT id) AS posts,
    coalesce(sum(if(t.negated, -t.valence, t.valence)), 0)::BIGINT AS contribution
FROM lexicon l LEFT JOIN post_tokens t ON token = term
WHERE l.valence <> 0 GROUP BY term
