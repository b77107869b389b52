WITH RECURSIVE edges AS (
    SELECT 'mid' AS link_kind, element.mid AS link, 'wikipedia' AS next_kind, element.wikipedia AS next_link
    FROM elements
    UNION SELECT 'wikipedia', element.wikipedia, 'mid', element.mid FROM elements
), reach AS (
    SELECT link_kind, link, link_kind AS far_kind, link AS far_link FROM edges WHERE link IS NOT NULL
    UNION
    SELECT r.link_kind, r.link, next_kind, next_link
    FROM reach r JOIN edges e ON e.link_kind = far_kind AND e.link = far_link WHERE next_link IS NOT NULL
)
SELECT link_kind, link, min(far_link) AS group_id, count(*) AS group_size FROM reach GROUP BY link_kind, link
