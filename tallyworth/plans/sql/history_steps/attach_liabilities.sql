SELECT portfolio_id, date, sum(amount)::DECIMAL(28,8) AS liabilities
FROM ${report_dates} LEFT JOIN liabilities USING (portfolio_id, date)
GROUP BY portfolio_id, date
