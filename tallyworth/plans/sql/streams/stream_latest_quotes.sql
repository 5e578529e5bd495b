SELECT * FROM ${quote_history} QUALIFY close_date = max(close_date) OVER (PARTITION BY feed, code)
