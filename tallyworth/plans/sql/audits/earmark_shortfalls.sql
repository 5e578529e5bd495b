SELECT *, (earmark - balance)::DECIMAL(28,8) AS shortfall
FROM (
  SELECT b.*, sum(qty)::DECIMAL(28,8) AS earmark
  FROM (
    SELECT portfolio_id, date, sum(amount)::DECIMAL(28,8) AS balance
    FROM cash_accounts WHERE name = 'main bank' GROUP BY ALL
  ) b
  JOIN ledger_entries l ON l.portfolio_id = b.portfolio_id AND l.date <= b.date
  WHERE unit_type = 'dollars' AND account_class IN ('index', 'speculative')
    AND transaction_type IS DISTINCT FROM 'loan interest'
  GROUP BY ALL
)
WHERE earmark > 0 AND earmark > balance
