WITH bars AS (
  SELECT feed, code, date_trunc('month', close_date)::DATE AS month,
         first(close_price ORDER BY close_date) AS first_close, max(close_price) AS high_close,
         min(close_price) AS low_close, last(close_price ORDER BY close_date) AS last_close,
         count(*) AS closes
  FROM ${quote_history}
  GROUP BY ALL
)
SELECT b.*, b.last_close::DOUBLE / p.last_close AS growth
FROM bars b
LEFT JOIN bars p ON p.feed = b.feed AND p.code = b.code AND p.month = b.month - INTERVAL 1 MONTH
