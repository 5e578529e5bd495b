SELECT n.*, unit_price FROM ${net_positions} n JOIN ${at_valuation_date} USING (portfolio_id, name)
