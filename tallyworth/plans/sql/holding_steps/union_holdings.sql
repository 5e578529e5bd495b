SELECT * FROM ${bank_holdings}
UNION ALL BY NAME SELECT * FROM ${price_positions} JOIN ${valuation_date} USING (portfolio_id)
UNION ALL BY NAME SELECT *, 1::DECIMAL(17,8) AS unit_price FROM ${stamp_snapshot_date}
