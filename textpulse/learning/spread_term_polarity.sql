WITH RECURSIVE uses AS MATERIALIZED (
    SELECT DISTINCT id, token AS term, l.valence
    FROM post_tokens LEFT JOIN lexicon l ON l.term = token
    WHERE negator IS NOT TRUE AND token NOT IN (SELECT stopword FROM language_stopwords)
), steps AS (
    SELECT 0 AS step, term, count(*) AS posts, 0::DOUBLE AS polarity FROM uses WHERE valence IS NULL GROUP BY term
    UNION ALL
    SELECT step + 1, term, count(*), avg(post_value)
    FROM (
        SELECT id, max(step) AS step, avg(coalesce(valence, polarity)) AS post_value
        FROM uses LEFT JOIN steps USING (term) GROUP BY id
    ) JOIN uses USING (id)
    WHERE valence IS NULL AND step < 10 GROUP BY step, term
)
SELECT term, posts, if(abs(polarity) < 0.000000001, 0, polarity) AS polarity FROM steps WHERE step = 10
