SELECT h.*, v.date AS valuation_date, last_price_date, last_price,
       (v.date - last_price_date)::INTEGER AS days_stale,
       round(qty * last_price, 8)::DECIMAL(28,8) AS stale_value
FROM (FROM ${drop_closed} ANTI JOIN ${at_valuation_date} USING (portfolio_id, name)) h
LEFT JOIN ${valuation_date} v USING (portfolio_id)
LEFT JOIN ${last_prices} USING (portfolio_id, name)
