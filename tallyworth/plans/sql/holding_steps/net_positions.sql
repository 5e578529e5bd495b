SELECT portfolio_id, name, account_class, unit_type, coalesce(sum(qty), 0)::DECIMAL(28,8) AS qty
FROM ledger_entries
WHERE name IS NOT NULL AND account_class IS NOT NULL AND unit_type <> 'dollars'
GROUP BY ALL
