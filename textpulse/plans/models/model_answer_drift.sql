WITH paired AS (
    SELECT coalesce(lang, 'und') AS lang, a.score, r.score AS old_score,
        list_distinct(coalesce([e.name FOR e IN a.entities], [])) AS names,
        list_distinct(coalesce([e.name FOR e IN r.entity], [])) AS old_names
    FROM answers a JOIN usable_results r USING (id) JOIN last_successes ON post_id = id AND analysis = 'document'
    WHERE a.score BETWEEN -1 AND 1
)
SELECT lang, count(*) AS posts, avg(score - old_score) AS mean_shift, avg(abs(score - old_score)) AS mean_abs_shift,
    count(*) FILTER (least(score, old_score) <= -0.25 AND greatest(score, old_score) >= 0.25) AS reversed,
    sum(len(list_intersect(names, old_names))) / nullif(sum(list_unique(names || old_names)), 0) AS name_overlap
FROM paired GROUP BY lang
