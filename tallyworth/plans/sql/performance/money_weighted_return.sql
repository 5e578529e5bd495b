WITH RECURSIVE flows AS (
  SELECT m.portfolio_id, v.date AS end_date, (v.date - m.date) / 365 AS years,
         sum(round(qty * unit_price, 8)) AS flow, sum(round(qty * last_price, 8)) AS worth
  FROM ${movements} m
  ASOF JOIN ${accepted_prices} USING (portfolio_id, name, date)
  JOIN ${last_prices} USING (portfolio_id, name)
  JOIN ${valuation_date} v USING (portfolio_id)
  WHERE unit_type <> 'dollars' AND m.date < v.date
  GROUP BY ALL
), totals AS (
  SELECT portfolio_id, end_date, sum(flow)::DECIMAL(28,8) AS net_invested,
         sum(worth)::DECIMAL(28,8) AS end_value,
         sign(sum(flow * pow(0.01::DOUBLE, years)) - sum(worth)) AS low_side,
         sign(sum(flow * pow(100::DOUBLE, years)) - sum(worth)) AS high_side
  FROM flows
  GROUP BY ALL
), halvings AS (
  SELECT portfolio_id, 0 AS turn, 0.01::DOUBLE AS low, 100::DOUBLE AS high
  FROM totals WHERE low_side * high_side < 0
  UNION ALL
  SELECT portfolio_id, turn + 1, if(side >= 0, middle, low), if(side <= 0, middle, high)
  FROM (
    SELECT portfolio_id, turn, low, high, (low + high) / 2 AS middle,
           sign(sum(flow * pow((low + high) / 2, years)) - end_value) * low_side AS side
    FROM halvings JOIN totals USING (portfolio_id) JOIN flows USING (portfolio_id)
    WHERE turn < 60
    GROUP BY portfolio_id, turn, low, high, end_value, low_side
  )
)
SELECT portfolio_id, end_date, net_invested, end_value, (low + high) / 2 AS annual_growth
FROM totals LEFT JOIN (FROM halvings WHERE turn = 60) USING (portfolio_id)
