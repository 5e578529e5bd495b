SELECT portfolio_id, account_class, count(*) AS positions,
       count(*) - count(last_price) AS unpriced_positions,
       coalesce(sum(round(qty * last_price, 8)), 0)::DECIMAL(28,8) AS market_value
FROM ${stream_net_positions} LEFT JOIN ${last_prices} USING (portfolio_id, name)
WHERE qty <> 0 AND unit_type <> 'dollars'
GROUP BY ALL
