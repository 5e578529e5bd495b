WITH trades AS (
  SELECT * FROM ${value_trades}
  WHERE date IS NOT NULL AND account_class IS NOT NULL AND qty IS NOT NULL
), sales AS (
  SELECT portfolio_id, account_class, date, count(*) AS sells,
         if(count(injection) = count(*), -sum(injection), NULL)::DECIMAL(28,8) AS sale_value
  FROM trades
  WHERE transaction_type = 'sell'
  GROUP BY ALL
), paid AS (
  SELECT s.portfolio_id, s.account_class, s.date, sum(qty)::DECIMAL(28,8) AS proceeds
  FROM (FROM trades WHERE transaction_type = 'proceeds from sale') t
  ASOF JOIN sales s
    ON s.portfolio_id = t.portfolio_id AND s.account_class = t.account_class AND s.date <= t.date
  WHERE t.date - s.date <= 3
  GROUP BY ALL
)
SELECT *,
       CASE WHEN proceeds IS NULL THEN 'no_proceeds'
            WHEN sale_value IS NULL THEN 'unpriced'
            WHEN abs(proceeds - sale_value) * 50 <= abs(sale_value) THEN 'matched'
            ELSE 'differs' END AS status
FROM sales LEFT JOIN paid USING (portfolio_id, account_class, date)
