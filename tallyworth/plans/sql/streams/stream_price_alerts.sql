SELECT feed, code, payload_id, close_date,
       lag(close_price) OVER (PARTITION BY feed, code ORDER BY fetched, payload_id) AS previous_price,
       close_price AS price, if(price > previous_price, 'up', 'down') AS direction
FROM (
  SELECT * FROM ${stored_quotes}
  QUALIFY row_number() OVER (PARTITION BY payload_id, code ORDER BY close_date DESC, place) = 1
)
QUALIFY abs(price - previous_price) * 10 >= previous_price
