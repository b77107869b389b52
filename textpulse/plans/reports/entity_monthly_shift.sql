WITH months AS (
    SELECT entity_name, date_trunc('month', created_day)::DATE AS month_start, count(*) AS posts,
        avg(score) AS mean_score, var_samp(score) AS variance
    FROM post_entries WHERE score IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2
), paired AS (
    SELECT m.* EXCLUDE (variance), p.posts AS prior_posts, p.mean_score AS prior_score,
        sqrt(m.variance / m.posts + p.variance / p.posts) AS standard_error
    FROM months m JOIN months p ON p.entity_name = m.entity_name AND p.month_start + INTERVAL 1 MONTH = m.month_start
)
SELECT * EXCLUDE (standard_error),
    if(standard_error < 0.000001, NULL, (mean_score - prior_score) / standard_error) AS t_value
FROM paired
