SELECT * FROM ${report_dates} LEFT JOIN ${savings_series} USING (portfolio_id, date)
