SELECT version AS message_id, * EXCLUDE (kind, version) FROM enriched WHERE kind = 'message'
