WITH listed AS (
  SELECT * FROM ${bank_holdings}
  UNION ALL SELECT * FROM ${union_holdings} WHERE unit_type <> 'dollars'
  UNION ALL
  SELECT portfolio_id, v.date, 'cash', coalesce(sum(qty), 0), 1::DECIMAL(17,8), account_class, 'dollars'
  FROM ledger_entries JOIN ${valuation_date} v USING (portfolio_id)
  WHERE unit_type = 'dollars' AND account_class IS NOT NULL
  GROUP BY portfolio_id, v.date, account_class
), open AS (
  SELECT *,
         sum(if(name = 'cash' AND account_class IN ('index', 'speculative'), qty, 0))
           OVER (PARTITION BY portfolio_id) AS earmark
  FROM listed
  WHERE qty IS DISTINCT FROM 0
), netted AS (
  SELECT * EXCLUDE (earmark) REPLACE (if(name = 'main bank', qty - earmark, qty)::DECIMAL(28,8) AS qty)
  FROM open
)
SELECT *, round(qty * unit_price, 8)::DECIMAL(28,8) AS amount FROM netted
