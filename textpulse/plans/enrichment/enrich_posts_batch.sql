SELECT * EXCLUDE (kind, version) FROM enriched JOIN current_texts USING (kind, id, version) WHERE kind = 'post'
