SELECT id, lang, hits, (SELECT count(*) FROM post_tokens t WHERE t.id = l.id)::INT AS tokens FROM post_languages l
