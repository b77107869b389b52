SELECT id, sentence_no::INT AS sentence_no, token_no::INT AS token_no, phrase, entity_name, c.kind
FROM mentions m JOIN current_texts USING (kind, id, version) LEFT JOIN entity_catalog c USING (entity_name)
WHERE m.kind = 'post'
