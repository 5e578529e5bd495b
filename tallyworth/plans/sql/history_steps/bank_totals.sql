SELECT portfolio_id, date, coalesce(sum(amount), 0)::DECIMAL(28,8) AS bank_cash
FROM cash_accounts
WHERE date IS NOT NULL
GROUP BY ALL
