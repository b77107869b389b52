SELECT community, created_day, count(*) AS posts, avg(score) AS mean_score, avg(magnitude) AS mean_magnitude,
    count(*) FILTER (score >= 0.25) AS positive, count(*) FILTER (score <= -0.25) AS negative,
    avg(score) - lag(avg(score)) OVER (PARTITION BY community ORDER BY created_day) AS score_change
FROM analysed WHERE community IS NOT NULL AND created_day IS NOT NULL GROUP BY community, created_day
