-- The files named like an export, numbered from each portfolio's oldest.
SELECT *,
       row_number() OVER (PARTITION BY portfolio_id ORDER BY modified_at, file_name, export_id) AS turn
FROM workbook_exports
WHERE starts_with(file_name, 'Finances') AND ends_with(file_name, '.xlsx')
