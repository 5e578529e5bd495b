WITH held AS (
  SELECT portfolio_id, name, account_class, unit_type, month_end, sum(qty)::DECIMAL(28,8) AS qty_cum
  FROM ${movements} JOIN ${month_ends} USING (portfolio_id)
  WHERE date <= month_end
  GROUP BY ALL
  HAVING sum(qty) <> 0
), priced AS (
  SELECT h.*, if(unit_type = 'dollars', NULL, p.date) AS price_date,
         if(unit_type = 'dollars', 1, p.unit_price)::DECIMAL(17,8) AS unit_price
  FROM held h
  ASOF LEFT JOIN ${accepted_prices} p
    ON p.portfolio_id = h.portfolio_id AND p.name = h.name AND p.date <= h.month_end
)
SELECT *, round(qty_cum * unit_price, 8)::DECIMAL(28,8) AS market_value FROM priced
