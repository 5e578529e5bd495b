SELECT f.portfolio_id, name, account_class, unit_type, d.date, sum(qty)::DECIMAL(28,8) AS qty_cum
FROM ${date_spine} d
JOIN ${daily_flows} f ON f.portfolio_id = d.portfolio_id AND f.date <= d.date
GROUP BY ALL
