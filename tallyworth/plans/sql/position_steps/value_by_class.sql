SELECT portfolio_id, date, account_class, sum(market_value)::DECIMAL(28,8) AS market_value
FROM ${valued_positions}
GROUP BY ALL
