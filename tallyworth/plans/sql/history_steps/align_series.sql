SELECT * FROM ${bank_totals} FULL JOIN ${daily_injections} USING (portfolio_id, date)
