SELECT portfolio_id, date, (-sum(qty))::DECIMAL(28,8) AS interest
FROM ledger_entries ANTI JOIN ${report_dates} USING (portfolio_id, date)
WHERE transaction_type = 'loan interest'
GROUP BY ALL
HAVING interest <> 0
