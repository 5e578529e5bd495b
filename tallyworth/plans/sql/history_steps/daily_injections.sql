SELECT portfolio_id, date, coalesce(sum(injection), 0)::DECIMAL(28,8) AS injection
FROM ${value_trades}
WHERE date IS NOT NULL
GROUP BY ALL
