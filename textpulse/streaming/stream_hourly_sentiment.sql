SELECT date_trunc('hour', publish_time) AS hour_start, count(*) AS messages,
    count(*) FILTER (net > 0) AS positive, count(*) FILTER (net < 0) AS negative,
    coalesce(sum(net) / nullif(4 * sum(n), 0), 0) AS score, sum(gross) / 4 AS magnitude
FROM message_tallies GROUP BY 1
