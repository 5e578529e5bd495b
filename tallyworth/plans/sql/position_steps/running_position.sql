SELECT *, (sum(qty) OVER by_date)::DECIMAL(28,8) AS qty_cum, lead(date) OVER by_date AS next_date
FROM ${daily_flows}
WINDOW by_date AS (PARTITION BY portfolio_id, name, account_class, unit_type ORDER BY date)
