SELECT insert_id, id, 'null_id' AS problem FROM scored_posts WHERE id IS NULL
UNION SELECT insert_id, id, 'unknown_post' FROM scored_posts WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM posts)
UNION SELECT insert_id, id, 'superseded' FROM scored_posts
    ANTI JOIN latest_results USING (insert_id) WHERE id IS NOT NULL
UNION SELECT insert_id, id, 'failure_mark' FROM scored_posts WHERE score = 9999
UNION SELECT insert_id, id, 'score_range' FROM scored_posts WHERE score <> 9999 AND score NOT BETWEEN -1 AND 1
UNION SELECT insert_id, id, 'magnitude_range' FROM scored_posts WHERE magnitude < 0 OR NOT isfinite(magnitude)
UNION SELECT insert_id, id, 'nameless_entity' FROM elements WHERE element.name IS NULL
UNION SELECT insert_id, id, 'repeated_name' FROM elements
    GROUP BY insert_id, id HAVING count(element.name) > count(DISTINCT element.name)
UNION SELECT insert_id, id, 'entity_range' FROM elements
    WHERE element IS NOT NULL AND (
        element.salience BETWEEN 0 AND 1 AND element.score BETWEEN -1 AND 1
        AND isfinite(element.magnitude) AND element.magnitude >= 0
    ) IS NOT TRUE
