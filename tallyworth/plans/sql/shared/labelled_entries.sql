-- Dated entries that name a position.
SELECT * REPLACE (coalesce(qty, 0) AS qty)
FROM ledger_entries
WHERE date IS NOT NULL AND name IS NOT NULL AND account_class IS NOT NULL AND unit_type IS NOT NULL
