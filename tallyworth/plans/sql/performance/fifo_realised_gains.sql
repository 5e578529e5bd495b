SELECT *, round(qty * (sell_price - buy_price), 8)::DECIMAL(28,8) AS gain
FROM (
  SELECT portfolio_id, name, account_class, unit_type, s.date AS sell_date, l.date AS buy_date,
         (least(l.bought, s.sold) - greatest(l.bought - l.qty, s.sold - s.drawn))::DECIMAL(28,8) AS qty,
         (s.date - l.date)::INTEGER AS days_held, l.unit_price AS buy_price, s.unit_price AS sell_price
  FROM ${inventory} l JOIN ${inventory} s USING (portfolio_id, name, account_class, unit_type)
  WHERE l.qty > 0 AND s.drawn > 0
)
WHERE qty > 0
