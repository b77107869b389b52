SELECT DISTINCT id, concat(title, chr(10), chr(10), selftext) AS body, score, magnitude
FROM message_tallies WHERE id NOT IN (SELECT id FROM latest_results)
