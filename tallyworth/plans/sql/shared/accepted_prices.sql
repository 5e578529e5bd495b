-- The single distinct price of an asset and day.
SELECT portfolio_id, date, name, min(unit_price) AS unit_price
FROM asset_values
WHERE date IS NOT NULL AND name IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT unit_price) = 1
