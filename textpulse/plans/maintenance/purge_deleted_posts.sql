SELECT insert_id, id, score, magnitude
FROM scored_posts ANTI JOIN (SELECT id FROM latest_posts WHERE selftext IN ('[deleted]', '[removed]')) USING (id)
