-- The non-empty lines below the header of every sheet of every export.
WITH sheets AS (
  SELECT portfolio_id, export_id,
         unnest(['asset_info', 'ledger_entries', 'asset_values', 'cash_accounts', 'liabilities']) AS sheet,
         unnest([asset_info_csv, ledger_entries_csv, asset_values_csv, cash_accounts_csv,
                 liabilities_csv]) AS text
  FROM ${candidate_exports}
), lines AS (
  SELECT portfolio_id, export_id, sheet, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
  FROM (SELECT *, string_split(replace(text, chr(13) || chr(10), chr(10)), chr(10)) AS parts FROM sheets)
)
SELECT * FROM lines WHERE line_no > 1 AND line <> ''
