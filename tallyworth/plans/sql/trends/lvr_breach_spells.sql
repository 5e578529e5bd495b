SELECT portfolio_id, min(date) AS start_date, max(date) AS end_date, count(*) AS reports,
       max(lvr) AS peak_lvr, max(liabilities) AS peak_liabilities,
       last(next_date ORDER BY date) AS recovered_on
FROM (
  SELECT *, lead(date) OVER by_date AS next_date, count_if(lvr <= 0.7) OVER by_date AS run
  FROM ${balance_history}
  WHERE lvr IS NOT NULL AND bank_cash IS NOT NULL
  WINDOW by_date AS (PARTITION BY portfolio_id ORDER BY date)
)
WHERE lvr > 0.7
GROUP BY portfolio_id, run
