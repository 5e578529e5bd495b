WITH held AS (
  SELECT portfolio_id, name, account_class, unit_type, month_end AS from_date,
         last_day(month_end + 1) AS to_date, code, qty_cum AS qty
  FROM ${month_end_positions} JOIN ${listings} USING (portfolio_id, name)
  WHERE unit_type <> 'dollars' AND feed = 'us'
), shares AS (
  SELECT * FROM ${quote_history} WHERE feed = 'us'
), rates AS (
  SELECT close_date, close_price::DOUBLE AS rate
  FROM ${quote_history} WHERE feed = 'fx' AND code = 'AUDUSD'
)
SELECT h.*, qty::DOUBLE * (p1.close_price - p0.close_price) / r0.rate AS price_effect,
       qty::DOUBLE * p1.close_price * (1 / r1.rate - 1 / r0.rate) AS currency_effect
FROM held h
ASOF JOIN shares p0 ON p0.code = h.code AND p0.close_date <= from_date
ASOF JOIN shares p1 ON p1.code = h.code AND p1.close_date <= to_date
ASOF JOIN rates r0 ON r0.close_date <= from_date
ASOF JOIN rates r1 ON r1.close_date <= to_date
