SELECT year,
       CASE WHEN portfolio_id IS NULL THEN 'all' WHEN account_class IS NULL THEN 'portfolio'
            WHEN name IS NULL THEN 'class' ELSE 'asset' END AS level,
       portfolio_id, account_class, name, count(*) AS trades,
       count(*) - count(injection) AS unpriced_trades,
       sum(greatest(injection, 0))::DECIMAL(28,8) AS put_in,
       sum(greatest(-injection, 0))::DECIMAL(28,8) AS taken_out,
       coalesce(sum(injection), 0)::DECIMAL(28,8) AS net_invested
FROM (SELECT *, year(date)::INTEGER AS year FROM ${valued_trades})
WHERE date IS NOT NULL AND name IS NOT NULL AND account_class IS NOT NULL
GROUP BY year, ROLLUP (portfolio_id, account_class, name)
