WITH both_values AS (
    SELECT id, sentence_no, greatest(-4, least(4, sum(t.valence * if(negated, -1, 1)))) AS old_q,
        greatest(-4, least(4, sum(coalesce(e.valence, t.valence) * if(negated, -1, 1)))) AS q
    FROM post_tokens t LEFT JOIN lexicon_edits e ON term = token GROUP BY id, sentence_no
)
SELECT id, sum(old_q) / (4 * count(*)) AS old_score, sum(abs(old_q)) / 4 AS old_magnitude,
    sum(q) / (4 * count(*)) AS score, sum(abs(q)) / 4 AS magnitude
FROM both_values GROUP BY id HAVING sum(q) <> sum(old_q) OR sum(abs(q)) <> sum(abs(old_q))
