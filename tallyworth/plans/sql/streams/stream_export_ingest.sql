SELECT portfolio_id, sheet, export_id, count(*) FILTER (status = 'ok') AS ok_rows,
       count(*) FILTER (status <> 'ok') AS bad_rows, max(date) AS last_date
FROM (
  SELECT portfolio_id, export_id,
         unnest(['asset_info', 'ledger_entries', 'asset_values', 'cash_accounts', 'liabilities']) AS sheet
  FROM ${latest_export}
)
LEFT JOIN ${workbook_load} USING (portfolio_id, export_id, sheet)
GROUP BY ALL
