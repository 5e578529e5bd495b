WITH good AS (SELECT *, NULL::TIMESTAMP AS entered_at FROM ${workbook_load} WHERE status = 'ok'),
ledger_entries AS (SELECT *, value AS qty FROM good WHERE sheet = 'ledger_entries'),
asset_values AS (SELECT *, value::DECIMAL(17,8) AS unit_price FROM good WHERE sheet = 'asset_values'),
cash_accounts AS (SELECT *, value AS amount FROM good WHERE sheet = 'cash_accounts'),
liabilities AS (SELECT *, value AS amount FROM good WHERE sheet = 'liabilities'),
holdings AS (SELECT * FROM ${inline current_holdings}),
history AS (SELECT * FROM ${inline balance_history}),
known AS (
  SELECT * FROM history
  WHERE net_worth IS NOT NULL
  QUALIFY date = max(date) OVER (PARTITION BY portfolio_id)
)
SELECT e.portfolio_id, e.export_id,
       (SELECT max(date) FROM asset_values a WHERE a.portfolio_id = e.portfolio_id) AS valuation_date,
       (SELECT count(*) FROM holdings h WHERE h.portfolio_id = e.portfolio_id) AS holdings_rows,
       (SELECT coalesce(sum(amount), 0)::DECIMAL(28,8)
        FROM holdings h WHERE h.portfolio_id = e.portfolio_id) AS holdings_amount,
       (SELECT count(*) FROM history h WHERE h.portfolio_id = e.portfolio_id) AS history_rows,
       known.date AS net_worth_date, net_worth, savings_total
FROM ${latest_export} e LEFT JOIN known USING (portfolio_id)
