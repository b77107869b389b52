WITH together AS (
    SELECT DISTINCT id, sentence_no, entity_name, token AS term, negated
    FROM mentions JOIN post_tokens USING (kind, id, version, sentence_no) WHERE kind = 'post' AND valence <> 0
)
SELECT entity_name, (row_number() OVER (PARTITION BY entity_name ORDER BY count(*) DESC, term, negated))::INT AS place,
    term, negated, count(*) AS sentence_count
FROM together GROUP BY entity_name, term, negated
QUALIFY place <= 5
