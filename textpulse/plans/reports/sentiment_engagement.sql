SELECT community, count(*) AS posts,
    if(count(DISTINCT score) > 1 AND count(DISTINCT votes) > 1, corr(score, ln(1 + votes)), NULL) AS score_votes,
    if(count(DISTINCT magnitude) > 1 AND count(DISTINCT votes) > 1, corr(magnitude, ln(1 + votes)), NULL)
        AS magnitude_votes,
    if(count(DISTINCT magnitude) > 1 AND count(DISTINCT num_comments) > 1, corr(magnitude, ln(1 + num_comments)), NULL)
        AS magnitude_comments
FROM analysed WHERE community IS NOT NULL AND isfinite(magnitude) AND votes >= 0 AND num_comments >= 0
GROUP BY community HAVING count(*) >= 10
