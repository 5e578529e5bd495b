WITH old AS (
  WITH ledger_entries AS (FROM main.ledger_entries WHERE epoch(entered_at) < epoch(DATE '2020-12-01')),
       asset_values AS (FROM main.asset_values WHERE epoch(entered_at) < epoch(DATE '2020-12-01')),
       cash_accounts AS (FROM main.cash_accounts WHERE epoch(entered_at) < epoch(DATE '2020-12-01')),
       liabilities AS (FROM main.liabilities WHERE epoch(entered_at) < epoch(DATE '2020-12-01'))
  SELECT * FROM ${inline balance_history}
)
SELECT portfolio_id, date,
       CASE WHEN o.date IS NULL THEN 'inserted' WHEN n.date IS NULL THEN 'deleted' ELSE 'updated' END
         AS change,
       o.net_worth AS old_net_worth, n.net_worth AS new_net_worth,
       o.savings_total AS old_savings_total, n.savings_total AS new_savings_total
FROM old o FULL JOIN ${balance_history} n USING (portfolio_id, date)
WHERE o.date IS NULL OR n.date IS NULL OR o.net_worth IS DISTINCT FROM n.net_worth
   OR o.savings_total IS DISTINCT FROM n.savings_total
