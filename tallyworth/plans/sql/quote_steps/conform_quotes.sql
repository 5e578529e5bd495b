SELECT feed, code, close_date, close_price, payload_id FROM ${stored_quotes}
