SELECT portfolio_id, date, (-sum(paid))::DECIMAL(28,8) AS interest
FROM ${report_dates}
LEFT JOIN (
  SELECT portfolio_id, date, coalesce(qty, 0) AS paid
  FROM ledger_entries WHERE transaction_type = 'loan interest'
) USING (portfolio_id, date)
GROUP BY portfolio_id, date
