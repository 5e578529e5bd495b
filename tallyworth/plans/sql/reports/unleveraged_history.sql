WITH valued AS (
  SELECT p.portfolio_id, p.date, p.name, account_class,
         round(sum(qty)::DECIMAL(28,8) * unit_price, 8) AS worth
  FROM ${accepted_prices} p
  JOIN ${labelled_entries} m
    ON m.portfolio_id = p.portfolio_id AND m.name = p.name AND m.date <= p.date
  WHERE p.date >= DATE '2018-08-03'
     OR EXISTS (FROM ${labelled_entries} e WHERE e.portfolio_id = p.portfolio_id AND e.date = p.date)
  GROUP BY p.portfolio_id, p.date, p.name, account_class, unit_type, unit_price
), classes AS (
  SELECT portfolio_id, date,
         sum(worth) FILTER (account_class = 'index')::DECIMAL(28,8) AS index_value,
         sum(worth) FILTER (account_class = 'speculative')::DECIMAL(28,8) AS speculative_value,
         sum(worth) FILTER (name = 'cash')::DECIMAL(28,8) AS owed_cash
  FROM valued
  GROUP BY ALL
), totals AS (
  SELECT *,
         if(bank_cash IS NULL AND owed_cash IS NULL, NULL, date) AS saving_day,
         (bank_cash - owed_cash + index_value + speculative_value)::DECIMAL(28,8) AS net_worth,
         (bank_cash + injected - owed_cash)::DECIMAL(28,8) AS savings_total
  FROM classes FULL JOIN ${carry_savings} USING (portfolio_id, date)
)
SELECT portfolio_id, date, index_value, speculative_value, net_worth, bank_cash, injected, owed_cash,
       savings_total, (savings_total - opening_savings)::DECIMAL(28,8) AS savings_change,
       monthly_target::DOUBLE * (saving_day - min(saving_day) OVER by_date) * 12 / 365 AS savings_target,
       (net_worth - first_value(net_worth) OVER by_date)::DECIMAL(28,8) AS net_worth_change,
       (net_worth_change - savings_change)::DECIMAL(28,8) AS capital_gain
FROM totals JOIN ${settings} USING (portfolio_id)
WINDOW by_date AS (PARTITION BY portfolio_id ORDER BY date)
