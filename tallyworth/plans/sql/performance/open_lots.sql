SELECT *, round(qty_left * (last_price - buy_price), 8)::DECIMAL(28,8) AS unrealised_gain
FROM (
  SELECT portfolio_id, name, account_class, unit_type, buy_date, qty AS qty_bought,
         (qty - coalesce(used, 0))::DECIMAL(28,8) AS qty_left, unit_price AS buy_price, last_price
  FROM (SELECT *, date AS buy_date FROM ${inventory})
  LEFT JOIN (
    SELECT portfolio_id, name, account_class, unit_type, buy_date, sum(qty) AS used
    FROM ${fifo_realised_gains} GROUP BY ALL
  ) USING (portfolio_id, name, account_class, unit_type, buy_date)
  LEFT JOIN ${last_prices} USING (portfolio_id, name)
)
WHERE qty_left > 0
