WITH held AS (
  SELECT portfolio_id, name, account_class, unit_type, d.date, sum(qty)::DECIMAL(21,8) AS qty
  FROM ${daily_flows} f
  JOIN (SELECT day::DATE AS date
        FROM generate_series(DATE '2018-08-03', DATE '2020-12-31', INTERVAL 1 DAY) days(day)) d
    ON f.date <= d.date
  WHERE unit_type <> 'dollars'
  GROUP BY ALL
  HAVING sum(qty) <> 0
), priced AS (
  SELECT h.portfolio_id, h.date, qty,
         coalesce(c.close_date >= coalesce(p.date, c.close_date), false) AS quoted,
         if(quoted, c.close_date, p.date) AS price_date,
         if(quoted, price_aud, unit_price)::DECIMAL(17,8) AS price
  FROM (FROM held LEFT JOIN ${listings} USING (portfolio_id, name)) h
  ASOF LEFT JOIN ${accepted_prices} p
    ON p.portfolio_id = h.portfolio_id AND p.name = h.name AND p.date <= h.date
  ASOF LEFT JOIN (FROM ${home_currency_closes} WHERE price_aud IS NOT NULL) c
    ON c.feed = h.feed AND c.code = h.code AND c.close_date <= h.date
)
SELECT portfolio_id, date, count(*) AS positions, count(*) FILTER (quoted) AS quoted_positions,
       count(*) FILTER (price IS NULL) AS unpriced_positions, min(price_date) AS oldest_price_date,
       coalesce(sum(round(qty * price, 8)), 0)::DECIMAL(28,8) AS market_value
FROM priced
GROUP BY ALL
