SELECT id, message_id, publish_time, score, magnitude FROM message_tallies
QUALIFY row_number() OVER (PARTITION BY id ORDER BY publish_time DESC, message_id DESC) = 1
