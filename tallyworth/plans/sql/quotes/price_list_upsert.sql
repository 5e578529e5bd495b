SELECT portfolio_id, date, name, coalesce(n.unit_price, o.unit_price) AS unit_price,
       CASE WHEN o.unit_price IS NULL THEN 'inserted'
            WHEN o.unit_price <> n.unit_price THEN 'updated'
            ELSE 'kept' END AS action
FROM ${accepted_prices} o
FULL JOIN (
  SELECT portfolio_id, date, name, min(unit_price) AS unit_price
  FROM ${current_prices}
  WHERE name IS NOT NULL
  GROUP BY ALL
  HAVING count(DISTINCT unit_price) = 1
) n USING (portfolio_id, date, name)
