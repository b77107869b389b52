SELECT id, sentence_no::INT AS sentence_no, tokens::INT AS tokens, q / 4 AS score, abs(q) / 4 AS magnitude
FROM sentence_values JOIN current_texts USING (kind, id, version)
WHERE kind = 'post'
