SELECT p.id, s.score AS post_score, coalesce(sum(net) / nullif(4 * sum(n), 0), 0) AS comment_score,
    count(*) AS comment_count, count(*) FILTER (net > 0) AS positive, count(*) FILTER (net < 0) AS negative
FROM latest_posts p JOIN crawl_scores s USING (id, retrieved_on) JOIN comment_tallies c ON c.post_id = p.id
GROUP BY p.id, s.score
