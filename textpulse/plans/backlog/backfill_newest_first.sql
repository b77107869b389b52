SELECT id, row_number() OVER (ORDER BY created_utc DESC NULLS LAST, id) AS send_order, created_utc, title, selftext
FROM pending_of_2017
QUALIFY send_order <= 1000000
