WITH matched AS (
    SELECT insert_id, place, element, metadata['wikipedia_url'] AS listed_url, metadata['mid'] AS listed_mid
    FROM elements JOIN entity_aliases ON phrase = lower(element.name) JOIN entity_catalog USING (entity_name)
)
SELECT insert_id, place, element.name AS entity_name, coalesce(element.wikipedia, listed_url) AS wikipedia,
    coalesce(element.mid, listed_mid) AS mid
FROM matched
WHERE (element.wikipedia <> listed_url OR element.mid <> listed_mid) IS NOT TRUE
    AND (element.wikipedia IS NULL AND listed_url IS NOT NULL OR element.mid IS NULL AND listed_mid IS NOT NULL)
