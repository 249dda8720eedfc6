-- The earliest delivery of every message, raw columns unchanged.
SELECT * FROM pos_feed
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY received_at) = 1
