SELECT id, lang, if(lang = 'en', 'scored', 'skipped') AS outcome,
    if(lang = 'en', score, NULL) AS score, if(lang = 'en', magnitude, NULL) AS magnitude
FROM latest_posts JOIN crawl_scores USING (id, retrieved_on) JOIN post_languages USING (id)
