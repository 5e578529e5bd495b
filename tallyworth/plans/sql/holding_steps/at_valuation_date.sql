SELECT * FROM ${accepted_prices} SEMI JOIN ${valuation_date} USING (portfolio_id, date)
