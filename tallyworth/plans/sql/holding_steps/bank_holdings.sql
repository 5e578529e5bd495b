SELECT portfolio_id, date, name, amount::DECIMAL(28,8) AS qty, 1::DECIMAL(17,8) AS unit_price,
       'savings' AS account_class, 'dollars' AS unit_type
FROM cash_accounts SEMI JOIN ${valuation_date} USING (portfolio_id, date)
