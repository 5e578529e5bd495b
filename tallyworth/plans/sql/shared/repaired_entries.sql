-- Every entry with each text replaced by the usual one that it resembles.
WITH usual AS (
  SELECT portfolio_id, 'name' AS cell, name AS text, count(*) AS uses FROM asset_values GROUP BY ALL
  UNION ALL
  SELECT portfolio_id, cell, unnest(labels), 1
  FROM (SELECT DISTINCT portfolio_id FROM ledger_entries), (VALUES
    ('account_class', ['index', 'speculative', 'leveraged']),
    ('unit_type', ['dollars', 'units', 'coins']),
    ('transaction_type', ['buy', 'sell', 'proceeds from sale', 'loan interest', 'loan drawdown',
                          'dividend', 'dividend reinvestment', 'fee', 'deposit', 'withdrawal'])
  ) known(cell, labels)
), repairs AS (
  SELECT entry_id, e.cell, e.text AS old, first(u.text ORDER BY uses DESC, u.text) AS new
  FROM (UNPIVOT ledger_entries ON name, account_class, unit_type, transaction_type
        INTO NAME cell VALUE text) e
  JOIN usual u ON u.portfolio_id = e.portfolio_id AND u.cell = e.cell
   AND translate(trim(u.text, ' ' || chr(9) || chr(160)),
                 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
     = translate(trim(e.text, ' ' || chr(9) || chr(160)),
                 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
  GROUP BY ALL
)
SELECT e.* REPLACE (coalesce(texts['name'], name) AS name,
                    coalesce(texts['account_class'], account_class) AS account_class,
                    coalesce(texts['unit_type'], unit_type) AS unit_type,
                    coalesce(texts['transaction_type'], transaction_type) AS transaction_type),
       texts IS NOT NULL AS changed
FROM ledger_entries e
LEFT JOIN (SELECT entry_id, map_from_entries(list((cell, new))) AS texts
           FROM repairs WHERE old <> new GROUP BY entry_id) USING (entry_id)
