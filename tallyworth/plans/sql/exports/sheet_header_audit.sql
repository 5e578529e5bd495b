WITH sheets AS (
  SELECT portfolio_id, export_id, turn = max(turn) OVER (PARTITION BY portfolio_id) AS newest,
         unnest(['asset_info', 'ledger_entries', 'asset_values', 'cash_accounts', 'liabilities']) AS sheet,
         unnest([asset_info_csv, ledger_entries_csv, asset_values_csv, cash_accounts_csv,
                 liabilities_csv]) AS text,
         string_split(unnest([
           'Name,Code,Exchange,Category', 'Date,Name,AccountClass,UnitType,TransactionType,Qty',
           'Date,Name,UnitPrice($AU)', 'Date,Name,Amount($AU)', 'Date,Amount($AU)']), ',') AS expected
  FROM ${candidate_exports}
), headers AS (
  SELECT *, if(line <> '' AND regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+'),
               list_transform(
                 regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
                 lambda cell: if(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell)),
               NULL) AS cells
  FROM (SELECT *, string_split(replace(text, chr(13) || chr(10), chr(10)), chr(10))[1] AS line FROM sheets)
), compared AS (
  SELECT *,
         if(cells IS NULL, NULL, list_filter(expected, lambda name: NOT list_contains(cells, name)))
           AS missing_names,
         list_filter(cells, lambda cell, place:
           NOT list_contains(expected, cell) OR list_contains(cells[:place - 1], cell)) AS extra_names
  FROM headers
)
SELECT portfolio_id, export_id, sheet, newest, missing_names, extra_names,
       CASE WHEN text IS NULL THEN 'no_sheet'
            WHEN cells IS NULL THEN 'unreadable'
            WHEN len(missing_names) > 0 THEN 'missing_columns'
            WHEN len(extra_names) > 0 THEN 'extra_columns'
            WHEN cells <> expected THEN 'reordered'
            ELSE 'ok' END AS status
FROM compared
