SELECT portfolio_id, date,
       sum(market_value) FILTER (account_class = 'index')::DECIMAL(28,8) AS index_value,
       sum(market_value) FILTER (account_class = 'speculative')::DECIMAL(28,8) AS speculative_value,
       sum(market_value) FILTER (account_class = 'leveraged')::DECIMAL(28,8) AS leveraged_value,
       sum(market_value) FILTER (
         account_class NOT IN ('index', 'speculative', 'leveraged'))::DECIMAL(28,8) AS other_value
FROM ${valued_positions}
GROUP BY ALL
