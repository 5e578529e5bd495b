-- Each listed asset with every feed that it asks.
SELECT * FROM (
  SELECT portfolio_id, name, 'us' AS feed, code FROM asset_info WHERE exchange = 'NYSE'
  UNION ALL SELECT portfolio_id, name, 'asx', code FROM asset_info WHERE exchange = 'ASX'
  UNION ALL SELECT portfolio_id, name, 'crypto', code FROM asset_info WHERE category = 'crypto'
)
WHERE code IS NOT NULL
