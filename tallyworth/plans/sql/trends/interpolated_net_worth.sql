WITH points AS (
  SELECT portfolio_id, date, net_worth FROM ${balance_history} WHERE net_worth IS NOT NULL
), months AS (
  SELECT portfolio_id,
         unnest(generate_series(date_trunc('month', min(date)), max(date), INTERVAL 1 MONTH))::DATE
           AS month
  FROM points
  GROUP BY portfolio_id
)
SELECT m.*, b.date AS before_date, a.date AS after_date,
       b.net_worth::DOUBLE
         + (a.net_worth - b.net_worth)::DOUBLE * (month - b.date) / greatest(a.date - b.date, 1)
         AS net_worth
FROM months m
ASOF JOIN points b ON b.portfolio_id = m.portfolio_id AND b.date <= m.month
ASOF JOIN points a ON a.portfolio_id = m.portfolio_id AND a.date >= m.month
