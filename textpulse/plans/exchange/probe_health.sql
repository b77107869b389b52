SELECT publish_time::DATE AS publish_day, count(*) AS probes,
    count(*) FILTER (id IN (SELECT id FROM latest_results)) AS answered, count(*) FILTER (score > 0) AS positive
FROM message_tallies
WHERE regexp_full_match(id, '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
GROUP BY 1
