WITH unpriced AS (
  SELECT DISTINCT portfolio_id, date, name
  FROM ${value_trades}
  WHERE date IS NOT NULL AND name <> 'cash' AND unit_price IS NULL
)
SELECT u.*, l.feed, l.code, c.close_date, c.price_aud AS unit_price
FROM unpriced u
LEFT JOIN ${listings} l USING (portfolio_id, name)
LEFT JOIN (FROM ${home_currency_closes} WHERE price_aud IS NOT NULL) c
  ON c.feed = l.feed AND c.code = l.code AND c.close_date BETWEEN u.date - 7 AND u.date
QUALIFY row_number() OVER (PARTITION BY u.portfolio_id, u.date, u.name ORDER BY c.close_date DESC) = 1
