WITH
-- The current state of each table.
latest_posts AS (
    SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) = 1
),
latest_comments AS (
    SELECT * FROM post_comments QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) = 1
),
latest_results AS (
    SELECT * FROM scored_posts WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY insert_id DESC) = 1
),
pending_crawls AS (
    SELECT * FROM posts WHERE id NOT IN (SELECT id FROM scored_posts WHERE id IS NOT NULL)
),
pending_of_2017 AS (
    SELECT * FROM pending_crawls WHERE starts_with(shard, '2017')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) = 1
),
usable_results AS (SELECT * FROM latest_results WHERE score BETWEEN -1 AND 1),
analysed AS (
    SELECT *, make_timestamp(created_utc * 1000000)::DATE AS created_day
    FROM usable_results JOIN latest_posts USING (id)
),
elements AS (
    SELECT insert_id, id, generate_subscripts(entity, 1)::INT AS place, unnest(entity) AS element FROM scored_posts
),
entries AS (
    SELECT id, element.name AS entity_name, element.score AS score, element.salience AS salience, element.mid AS mid
    FROM elements SEMI JOIN usable_results USING (insert_id)
    WHERE element.name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, element.name ORDER BY place DESC) = 1
),
post_entries AS (
    SELECT community, created_day, entity_name, if(e.score BETWEEN -1 AND 1, e.score, NULL) AS score
    FROM entries e JOIN analysed USING (id)
),

-- The outside model's log.
calls AS (SELECT DISTINCT ON (call_id) * FROM model_calls),
last_successes AS (
    SELECT * FROM calls WHERE status = 'OK'
    QUALIFY row_number() OVER (PARTITION BY post_id, analysis ORDER BY call_id DESC) = 1
),
answers AS (
    SELECT post_id AS id, d.sentiment.score::DOUBLE AS score, d.sentiment.magnitude::DOUBLE AS magnitude, e.entities
    FROM last_successes d JOIN last_successes e USING (post_id)
    WHERE d.analysis = 'document' AND e.analysis = 'entity'
),

-- Topic messages. Bytes are cut into would-be characters, and each invalid one becomes U+FFFD.
message_texts AS (
    SELECT DISTINCT ON (message_id) message_id, publish_time AT TIME ZONE 'UTC' AS publish_time, payload,
        coalesce(try(decode(payload)), array_to_string(list_transform(
            regexp_extract_all(hex(payload),
                '(?:C[2-9A-F]|D.)[89AB].|(?:E0[AB].|ED[89].|E[1-9A-CEF][89AB].)(?:[89AB].)?'
                || '|(?:F0[9AB].|F[1-3][89AB].|F48.)(?:[89AB].){0,2}|..'),
            lambda piece: coalesce(try(decode(unhex(piece))), chr(65533))), '')) AS content
    FROM topic_messages
),
decoded AS (
    SELECT message_id, publish_time, payload, id,
        CASE WHEN doc IS NULL THEN 'malformed' WHEN id IS NULL THEN 'missing_id' ELSE 'accepted' END AS outcome,
        if(id IS NULL, NULL, doc ->> 'title') AS title,
        if(id IS NULL, NULL, doc ->> 'selftext') AS selftext
    FROM (SELECT *, if(try(json_type(content)) = 'OBJECT', content, NULL) AS doc, doc ->> 'id' AS id FROM message_texts)
),
accepted AS (SELECT * FROM decoded WHERE outcome = 'accepted'),

-- Text analysis. A text is known by its kind, id and version.
texts AS NOT MATERIALIZED (
    SELECT DISTINCT 'post' AS kind, id, retrieved_on AS version, concat(title, chr(10), chr(10), selftext) AS body
    FROM posts
    UNION ALL SELECT 'comment', id, retrieved_on, coalesce(body, '') FROM latest_comments
    UNION ALL SELECT 'message', id, message_id, concat(title, chr(10), chr(10), selftext) FROM accepted
),
sentences AS NOT MATERIALIZED (
    SELECT kind, id, version, words, row_number() OVER (PARTITION BY kind, id, version ORDER BY piece_no) AS sentence_no
    FROM (
        SELECT kind, id, version, generate_subscripts(pieces, 1) AS piece_no,
            regexp_extract_all(unnest(pieces), '[\p{L}\p{N}]+(?:''\p{L}+)?') AS words
        FROM (
            SELECT *, regexp_replace(lower(body), 'https?://[^ \t\r\n]+', '', 'g') AS plain,
                regexp_split_to_array(plain, '[.!?\n]+') AS pieces
            FROM texts
        )
    )
    WHERE len(words) > 0
),
tokens AS NOT MATERIALIZED (
    SELECT *, lag(token) OVER in_sentence AS previous, lead(token) OVER in_sentence AS second_token,
        lead(token, 2) OVER in_sentence AS third_token
    FROM (
        SELECT kind, id, version, sentence_no, generate_subscripts(words, 1) AS token_no, unnest(words) AS token
        FROM sentences
    )
    WINDOW in_sentence AS (PARTITION BY kind, id, version, sentence_no ORDER BY token_no)
),
judged_tokens AS NOT MATERIALIZED (
    SELECT t.*, coalesce(own.valence, 0) AS valence, coalesce(earlier.negator, false) AS negated
    FROM tokens t LEFT JOIN lexicon own ON own.term = token LEFT JOIN lexicon earlier ON earlier.term = previous
),
sentence_values AS NOT MATERIALIZED (
    SELECT kind, id, version, sentence_no, count(*) AS tokens,
        greatest(-4, least(4, sum(if(negated, -valence, valence))))::INT AS q
    FROM judged_tokens GROUP BY ALL
),
tallies AS NOT MATERIALIZED (
    SELECT kind, id, version, count(q) AS n, coalesce(sum(q), 0) AS net, coalesce(sum(abs(q)), 0) AS gross,
        coalesce(sum(q) / (4 * count(q)), 0) AS score, coalesce(sum(abs(q)), 0) / 4 AS magnitude
    FROM texts LEFT JOIN sentence_values USING (kind, id, version) GROUP BY kind, id, version
),
matches AS NOT MATERIALIZED (
    SELECT * FROM (
        SELECT kind, id, version, sentence_no, token_no, unnest([1, 2, 3]) AS size,
            unnest([token, token || ' ' || second_token, token || ' ' || second_token || ' ' || third_token]) AS phrase
        FROM tokens
    ) JOIN entity_aliases USING (phrase)
),
mentions AS NOT MATERIALIZED (
    SELECT * FROM matches m JOIN sentence_values USING (kind, id, version, sentence_no)
    WHERE NOT EXISTS (
        SELECT 1 FROM matches longer
        WHERE longer.kind = m.kind AND longer.id = m.id AND longer.version = m.version
            AND longer.sentence_no = m.sentence_no AND longer.size > m.size
            AND longer.token_no <= m.token_no AND longer.token_no + longer.size >= m.token_no + m.size
    )
),
current_texts AS (SELECT 'post' AS kind, id, retrieved_on AS version FROM latest_posts),
crawl_scores AS (SELECT id, version AS retrieved_on, score, magnitude FROM tallies WHERE kind = 'post'),
comment_tallies AS (SELECT * FROM latest_comments JOIN tallies USING (id) WHERE kind = 'comment'),
message_tallies AS (
    SELECT a.*, n, net, gross, score, magnitude
    FROM accepted a JOIN tallies ON kind = 'message' AND version = message_id
),
text_entities AS NOT MATERIALIZED (
    SELECT kind, id, version, entity_name, count(*) AS mentions, sum(q) AS net, sum(abs(q)) AS gross,
        count(*) / sum(count(*)) OVER (PARTITION BY kind, id, version) AS salience,
        row_number() OVER (PARTITION BY kind, id, version ORDER BY count(*) DESC, entity_name) AS place
    FROM mentions GROUP BY kind, id, version, entity_name
),
enriched AS NOT MATERIALIZED (
    SELECT t.kind, version, id, score, magnitude, coalesce(place, 0)::INT AS place, entity_name, salience,
        e.gross / 4 AS entity_magnitude, e.net / (4 * e.mentions) AS entity_score,
        metadata['wikipedia_url'] AS wikipedia, metadata['mid'] AS mid
    FROM tallies t LEFT JOIN text_entities e USING (kind, id, version) LEFT JOIN entity_catalog USING (entity_name)
),
message_entities AS (
    SELECT message_id, a.id, publish_time, entity_name, mentions, net, gross
    FROM accepted a JOIN text_entities ON kind = 'message' AND version = message_id
),
post_tokens AS (SELECT * FROM judged_tokens JOIN current_texts USING (kind, id, version) WHERE kind = 'post'),
post_languages AS (
    SELECT id, coalesce(lang, 'und') AS lang, coalesce(hits, 0)::INT AS hits
    FROM latest_posts LEFT JOIN (
        SELECT id, lang, count(*) AS hits
        FROM post_tokens JOIN (SELECT DISTINCT * FROM language_stopwords) ON stopword = token GROUP BY id, lang
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY count(*) DESC, lang) = 1
    ) USING (id)
)
