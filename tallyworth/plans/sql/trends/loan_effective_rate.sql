WITH balances AS (
  SELECT portfolio_id, date, sum(amount) AS balance
  FROM liabilities
  WHERE date IS NOT NULL AND amount IS NOT NULL
  GROUP BY ALL
), days AS (
  SELECT portfolio_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
  FROM balances
  GROUP BY portfolio_id
), years AS (
  SELECT portfolio_id, year(date)::INTEGER AS year, count(*) AS loan_days, sum(balance) AS dollar_days
  FROM days ASOF JOIN balances USING (portfolio_id, date)
  WHERE balance > 0
  GROUP BY ALL
), paid AS (
  SELECT portfolio_id, year(date)::INTEGER AS year, -sum(qty) AS cost
  FROM ledger_entries
  WHERE transaction_type = 'loan interest'
  GROUP BY ALL
)
SELECT portfolio_id, year, loan_days, dollar_days::DOUBLE / loan_days AS average_balance,
       coalesce(cost, 0)::DECIMAL(28,8) AS interest, interest::DOUBLE * 365 / dollar_days AS annual_rate
FROM years LEFT JOIN paid USING (portfolio_id, year)
