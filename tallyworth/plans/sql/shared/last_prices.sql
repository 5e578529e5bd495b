-- The latest accepted price of each asset.
SELECT portfolio_id, name, date AS last_price_date, unit_price AS last_price
FROM ${accepted_prices}
QUALIFY date = max(date) OVER (PARTITION BY portfolio_id, name)
