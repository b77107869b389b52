WITH paired AS (
    SELECT community, abs(a.score - s.score) AS error,
        if(abs(a.score) >= 0.25, sign(a.score), 0) AS stored_class,
        if(abs(s.score) >= 0.25, sign(s.score), 0) AS our_class
    FROM analysed a JOIN crawl_scores s USING (id, retrieved_on) WHERE community IS NOT NULL
)
SELECT community, count(*) AS posts, count(*) FILTER (stored_class = our_class) AS same_class,
    count(*) FILTER (abs(stored_class - our_class) = 2) AS opposite, avg(error) AS mean_abs_error
FROM paired GROUP BY community
