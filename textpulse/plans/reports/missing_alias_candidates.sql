WITH unlisted AS (
    SELECT *, count(*) OVER (PARTITION BY name) AS name_uses, count(mid) OVER (PARTITION BY phrase, mid) AS mid_uses
    FROM (
        SELECT id, element.name AS name, lower(element.name) AS phrase, element.mid AS mid
        FROM elements SEMI JOIN usable_results USING (insert_id) WHERE element.name IS NOT NULL
    ) ANTI JOIN entity_aliases USING (phrase)
)
SELECT phrase, count(DISTINCT id) AS posts, first(name ORDER BY name_uses DESC, name) AS spelling,
    first(u.mid ORDER BY mid_uses DESC, u.mid) AS mid, count(DISTINCT u.mid) AS mids
FROM unlisted u GROUP BY phrase
