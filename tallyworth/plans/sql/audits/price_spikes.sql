SELECT *,
       CASE WHEN unit_price >= 5 * greatest(previous_price, next_price) THEN 'high'
            WHEN least(previous_price, next_price) >= 5 * unit_price THEN 'low' END AS kind
FROM (
  SELECT portfolio_id, name, date, unit_price,
         lag(unit_price) OVER by_date AS previous_price, lead(unit_price) OVER by_date AS next_price
  FROM ${accepted_prices}
  WHERE unit_price > 0
  WINDOW by_date AS (PARTITION BY portfolio_id, name ORDER BY date)
)
WHERE previous_price IS NOT NULL AND next_price IS NOT NULL AND kind IS NOT NULL
UNION ALL BY NAME
SELECT *, 'not_positive' AS kind FROM ${accepted_prices} WHERE unit_price <= 0
