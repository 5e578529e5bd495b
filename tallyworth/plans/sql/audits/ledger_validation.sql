SELECT entry_id, portfolio_id, 'missing_field' AS rule
FROM ledger_entries
WHERE date IS NULL OR name IS NULL OR account_class IS NULL OR unit_type IS NULL OR qty IS NULL
UNION ALL
SELECT entry_id, portfolio_id, 'unknown_class'
FROM ledger_entries
WHERE account_class NOT IN ('index', 'speculative', 'leveraged')
UNION ALL
SELECT entry_id, portfolio_id, 'wrong_sign'
FROM ledger_entries
WHERE (qty > 0 AND transaction_type IN ('sell', 'loan interest'))
   OR (qty < 0 AND transaction_type = 'proceeds from sale')
UNION ALL
SELECT entry_id, portfolio_id, 'unlisted_asset'
FROM ledger_entries ANTI JOIN asset_info USING (portfolio_id, name)
WHERE name IS NOT NULL AND unit_type <> 'dollars'
UNION ALL
SELECT entry_id, portfolio_id, 'after_valuation'
FROM ledger_entries l JOIN ${valuation_date} v USING (portfolio_id)
WHERE l.date > v.date
