SELECT portfolio_id, date_trunc('month', date)::DATE AS month, date,
       lag(date) OVER by_date AS previous_date,
       (net_worth - lag(net_worth) OVER by_date)::DECIMAL(28,8) AS net_worth_increase,
       (savings_total - lag(savings_total) OVER by_date)::DECIMAL(28,8) AS from_savings,
       (net_worth_increase - from_savings)::DECIMAL(28,8) AS from_capital_gains
FROM (
  SELECT * FROM ${balance_history}
  WHERE net_worth IS NOT NULL
  QUALIFY date = max(date) OVER (PARTITION BY portfolio_id, last_day(date))
)
WINDOW by_date AS (PARTITION BY portfolio_id ORDER BY date)
QUALIFY previous_date IS NOT NULL
