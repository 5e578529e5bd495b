SELECT portfolio_id, date, name, account_class, unit_type, transaction_type, value AS qty,
       export_id, line_no
FROM ${workbook_load}
WHERE sheet = 'ledger_entries' AND status = 'ok'
