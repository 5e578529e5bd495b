SELECT feed, code, close_date, close_price, payload_id
FROM ${stored_quotes}
QUALIFY row_number() OVER (
  PARTITION BY feed, code, close_date ORDER BY fetched DESC, payload_id DESC, place) = 1
