SELECT message_id, outcome, id, title, selftext FROM decoded
