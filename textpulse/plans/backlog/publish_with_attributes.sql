SELECT * FROM (
    SELECT id, unnest(['id', 'title', 'selftext']) AS attribute_key, unnest([id, title, selftext]) AS attribute_value
    FROM latest_posts
)
WHERE attribute_value IS NOT NULL
