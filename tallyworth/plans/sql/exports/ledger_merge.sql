SELECT * EXCLUDE (line_no) FROM ${load_ledger}
UNION ALL BY NAME
SELECT * EXCLUDE (entry_id, entered_at)
FROM ledger_entries
ANTI JOIN (
  SELECT portfolio_id
  FROM workbook_exports SEMI JOIN ${latest_export} USING (export_id)
  WHERE ledger_entries_csv IS NOT NULL
) USING (portfolio_id)
