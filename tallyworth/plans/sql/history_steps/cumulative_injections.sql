SELECT *, (sum(injection) OVER (PARTITION BY portfolio_id ORDER BY date))::DECIMAL(28,8) AS injected
FROM ${daily_injections}
