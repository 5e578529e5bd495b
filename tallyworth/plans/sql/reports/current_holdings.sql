WITH open AS (
  SELECT *,
         sum(if(name = 'cash' AND account_class IN ('index', 'speculative'), qty, 0))
           OVER (PARTITION BY portfolio_id) AS earmark
  FROM ${union_holdings}
  WHERE qty IS DISTINCT FROM 0
), netted AS (
  SELECT * EXCLUDE (earmark) REPLACE (if(name = 'main bank', qty - earmark, qty)::DECIMAL(28,8) AS qty)
  FROM open
)
SELECT *, round(qty * unit_price, 8)::DECIMAL(28,8) AS amount FROM netted
