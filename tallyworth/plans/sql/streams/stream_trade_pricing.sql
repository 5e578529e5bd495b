SELECT DISTINCT entry_id, portfolio_id, date, name, qty, unit_price,
       round(qty * unit_price, 8)::DECIMAL(28,8) AS injection
FROM ${capital_trades} t JOIN asset_values p USING (portfolio_id, date, name)
WHERE unit_price IS NOT NULL
  AND abs(epoch_us(t.entered_at) - epoch_us(p.entered_at)) <= 168 * 3600000000
