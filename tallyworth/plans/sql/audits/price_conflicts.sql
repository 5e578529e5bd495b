SELECT portfolio_id, date, name, count(*) AS copies, count(DISTINCT unit_price) AS distinct_prices,
       min(unit_price) AS low_price, max(unit_price) AS high_price,
       count(DISTINCT unit_price) > 1 AS rejected
FROM asset_values
WHERE date IS NOT NULL AND name IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
