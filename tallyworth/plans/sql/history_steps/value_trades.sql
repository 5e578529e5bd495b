SELECT t.*, unit_price, round(qty * unit_price, 8)::DECIMAL(28,8) AS injection
FROM ${capital_trades} t LEFT JOIN ${accepted_prices} USING (portfolio_id, date, name)
