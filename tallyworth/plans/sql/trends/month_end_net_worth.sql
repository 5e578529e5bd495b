WITH months AS (
  SELECT * FROM ${month_ends} m
  WHERE month_end >= (SELECT min(date) FROM asset_values a WHERE a.portfolio_id = m.portfolio_id)
), parts AS (
  SELECT * FROM months
  UNION ALL BY NAME
  SELECT portfolio_id, month_end, market_value
  FROM ${month_end_positions} SEMI JOIN months USING (portfolio_id, month_end)
  WHERE unit_type <> 'dollars'
  UNION ALL BY NAME
  SELECT portfolio_id, month_end, amount AS banked
  FROM months JOIN cash_accounts USING (portfolio_id)
  WHERE date <= month_end AND amount IS NOT NULL AND name IS NOT NULL
  QUALIFY date = max(date) OVER (PARTITION BY portfolio_id, month_end, name)
  UNION ALL BY NAME
  SELECT portfolio_id, month_end, amount AS owed
  FROM months JOIN liabilities USING (portfolio_id)
  WHERE date <= month_end AND amount IS NOT NULL
  QUALIFY date = max(date) OVER (PARTITION BY portfolio_id, month_end)
)
SELECT *, (investments + bank_cash - liabilities)::DECIMAL(28,8) AS net_worth
FROM (
  SELECT portfolio_id, month_end, coalesce(sum(market_value), 0)::DECIMAL(28,8) AS investments,
         coalesce(sum(banked), 0)::DECIMAL(28,8) AS bank_cash,
         coalesce(sum(owed), 0)::DECIMAL(28,8) AS liabilities
  FROM parts
  GROUP BY ALL
)
