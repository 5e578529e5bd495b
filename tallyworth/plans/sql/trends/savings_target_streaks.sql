SELECT portfolio_id, min(date) AS start_date, max(date) AS end_date, ahead, count(*) AS reports,
       last(savings_change - savings_target ORDER BY date) AS closing_gap
FROM (
  SELECT *, savings_change >= savings_target AS ahead,
         row_number() OVER (PARTITION BY portfolio_id ORDER BY date)
           - row_number() OVER (PARTITION BY portfolio_id, ahead ORDER BY date) AS run
  FROM ${balance_history}
  WHERE bank_cash IS NOT NULL
)
GROUP BY portfolio_id, ahead, run
