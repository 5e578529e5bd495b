SELECT portfolio_id, date, sum(market_value)::DECIMAL(28,8) AS owed_cash
FROM ${valued_positions}
WHERE name = 'cash'
GROUP BY ALL
