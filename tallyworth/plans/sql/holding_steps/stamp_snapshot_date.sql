SELECT * FROM ${ledger_cash} JOIN ${valuation_date} USING (portfolio_id)
