SELECT *, round(qty_cum * unit_price, 8)::DECIMAL(28,8) AS market_value
FROM (
  SELECT p.portfolio_id, p.date, p.name, account_class, unit_type,
         sum(qty)::DECIMAL(28,8) AS qty_cum, unit_price
  FROM ${accepted_prices} p
  JOIN ${movements} m ON m.portfolio_id = p.portfolio_id AND m.name = p.name AND m.date <= p.date
  GROUP BY ALL
)
