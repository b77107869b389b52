WITH paired AS (
    SELECT insert_id, id, retrieved_on AS version FROM analysed WHERE entity IS NOT NULL
), by_matching AS (
    SELECT DISTINCT id, entity_name, true AS matching FROM mentions JOIN paired USING (id, version) WHERE kind = 'post'
), by_model AS (
    SELECT DISTINCT id, entity_name, true AS model
    FROM elements JOIN paired USING (insert_id, id) JOIN entity_aliases ON phrase = lower(element.name)
)
SELECT entity_name, count(*) FILTER (matching AND model) AS found_by_both,
    count(*) FILTER (model IS NULL) AS matching_only, count(*) FILTER (matching IS NULL) AS model_only,
    found_by_both / count(*) AS agreement
FROM by_matching FULL JOIN by_model USING (id, entity_name) GROUP BY entity_name
