SELECT author, count(*) AS posts, count(DISTINCT community) AS communities, avg(score) AS mean_score,
    min(score) AS min_score, max(score) AS max_score, avg(baseline) AS expected_score
FROM (SELECT *, avg(score) OVER (PARTITION BY community) AS baseline FROM analysed WHERE community IS NOT NULL)
WHERE author <> '[deleted]' GROUP BY author
