SELECT feed, code, close_date, payload_id, lag(payload_id) OVER in_turn AS previous_payload_id,
       lag(close_price) OVER in_turn AS old_price, close_price AS new_price
FROM (
  SELECT * FROM ${stored_quotes}
  WHERE feed IN ('fx', 'us', 'asx')
  QUALIFY row_number() OVER (PARTITION BY payload_id, code, close_date ORDER BY place) = 1
)
WINDOW in_turn AS (PARTITION BY feed, code, close_date ORDER BY fetched, payload_id)
QUALIFY old_price <> new_price
