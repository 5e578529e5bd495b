SELECT feed, code, close_date, close_price, payload_id
FROM (SELECT DISTINCT * FROM ${stored_quotes})
QUALIFY rank() OVER (
  PARTITION BY feed, code
  ORDER BY close_date DESC, fetched DESC, payload_id DESC, if(feed = 'fx', place, 0) DESC) = 1
