SELECT portfolio_id, name, date, amount, lag(date) OVER by_date AS previous_date,
       (amount - lag(amount) OVER by_date)::DECIMAL(28,8) AS change
FROM (
  SELECT * FROM cash_accounts
  WHERE date IS NOT NULL AND name IS NOT NULL AND amount IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY portfolio_id, name, date ORDER BY entered_at DESC, amount DESC) = 1
)
WINDOW by_date AS (PARTITION BY portfolio_id, name ORDER BY date)
QUALIFY lead(date) OVER by_date IS NULL
