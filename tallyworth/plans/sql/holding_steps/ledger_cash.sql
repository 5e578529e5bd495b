SELECT portfolio_id, 'cash' AS name, account_class, unit_type,
       coalesce(sum(qty), 0)::DECIMAL(28,8) AS qty
FROM ledger_entries
WHERE unit_type = 'dollars' AND account_class IS NOT NULL
  AND transaction_type IS DISTINCT FROM 'loan interest'
GROUP BY portfolio_id, account_class, unit_type
