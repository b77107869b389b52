SELECT id, title, selftext, json_object('id', id, 'title', title, 'selftext', selftext)::VARCHAR AS payload
FROM pending_of_2017 ORDER BY id LIMIT 1000000
