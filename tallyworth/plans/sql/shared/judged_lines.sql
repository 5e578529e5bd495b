-- Every line of every export with its status and, if that is 'ok', its cells.
WITH split AS (
  SELECT *,
         regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') AS well_quoted,
         list_transform(
           regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
           lambda cell: nullif(if(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell), '')
         ) AS cells
  FROM ${raw_lines}
), typed AS (
  SELECT *,
         if(sheet = 'asset_info', NULL, cells[1]) AS date_text,
         if(sheet = 'asset_info', NULL, cells[-1]) AS number_text,
         if(regexp_full_match(date_text, '\d{4}-\d\d-\d\d|\d\d-[A-Za-z]{3}-\d{4}')
              AND NOT contains(date_text, '0000'),
            try_strptime(date_text, ['%Y-%m-%d', '%d-%b-%Y'])::DATE, NULL) AS day
  FROM split
), judged AS (
  SELECT *,
         CASE
           WHEN NOT well_quoted OR len(cells) <> CASE sheet
             WHEN 'ledger_entries' THEN 6 WHEN 'asset_info' THEN 4 WHEN 'liabilities' THEN 2 ELSE 3 END
             THEN 'bad_shape'
           WHEN date_text IS NOT NULL AND day IS NULL THEN 'bad_date'
           WHEN NOT regexp_full_match(number_text, '-?\d+(\.\d{1,8})?')
             OR len(regexp_extract(number_text, '\d+')) > if(sheet = 'asset_values', 9, 12)
             THEN 'bad_number'
           ELSE 'ok'
         END AS status,
         if(status = 'ok', sheet, NULL) AS good
  FROM typed
)
SELECT portfolio_id, export_id, sheet, line_no, status,
       if(status = 'ok', day, NULL) AS date,
       CASE WHEN good = 'asset_info' THEN cells[1] WHEN good <> 'liabilities' THEN cells[2] END AS name,
       if(good = 'asset_info', cells[2], NULL) AS code,
       if(good = 'asset_info', cells[3], NULL) AS exchange,
       if(good = 'asset_info', cells[4], NULL) AS category,
       if(good = 'ledger_entries', cells[3], NULL) AS account_class,
       if(good = 'ledger_entries', cells[4], NULL) AS unit_type,
       if(good = 'ledger_entries', cells[5], NULL) AS transaction_type,
       if(status = 'ok', number_text, NULL)::DECIMAL(20,8) AS value
FROM judged
