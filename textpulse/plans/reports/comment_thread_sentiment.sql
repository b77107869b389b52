WITH RECURSIVE paths AS (
    SELECT id, [id] AS path FROM latest_comments c
    WHERE NOT EXISTS (SELECT 1 FROM latest_comments parent WHERE parent.id = c.parent_id)
    UNION ALL
    SELECT c.id, list_append(path, c.id) FROM paths JOIN latest_comments c ON c.parent_id = paths.id
), branches AS (
    SELECT ancestor AS id, count(*) - 1 AS descendants,
        coalesce(sum(net) / nullif(4 * sum(n), 0), 0) AS branch_score, sum(gross) / 4 AS branch_magnitude
    FROM (SELECT id, unnest(path) AS ancestor FROM paths) JOIN comment_tallies USING (id) GROUP BY ancestor
)
SELECT id, path[1] AS root_id, (len(path) - 1)::INT AS depth, descendants, branch_score, branch_magnitude
FROM paths JOIN branches USING (id)
