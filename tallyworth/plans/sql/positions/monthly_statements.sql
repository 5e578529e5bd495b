WITH moves AS (
  SELECT m.portfolio_id, m.name, account_class, unit_type, m.date, qty,
         round(qty * unit_price, 8) AS worth
  FROM ${movements} m
  ASOF LEFT JOIN ${accepted_prices} p
    ON p.portfolio_id = m.portfolio_id AND p.name = m.name AND p.date <= m.date
  WHERE unit_type <> 'dollars'
), lines AS (
  SELECT portfolio_id, name, account_class, unit_type, month_end, opening,
         coalesce(sum(qty) FILTER (date <= opening), 0)::DECIMAL(28,8) AS opening_qty,
         coalesce(sum(qty), 0)::DECIMAL(28,8) AS closing_qty,
         list(if(date > opening AND qty > 0, worth, 0)) AS purchases,
         list(if(date > opening AND qty < 0, -worth, 0)) AS sales
  FROM moves
  JOIN (SELECT *, date_trunc('month', month_end)::DATE - 1 AS opening FROM ${month_ends})
    USING (portfolio_id)
  WHERE date <= month_end
  GROUP BY ALL
  HAVING max(date) > opening OR opening_qty <> 0
), valued AS (
  SELECT l.* EXCLUDE (opening, purchases, sales),
         if(opening_qty = 0, 0, round(opening_qty * o.unit_price, 8))::DECIMAL(28,8) AS opening_value,
         if(list_count(purchases) = len(purchases), list_sum(purchases), NULL)::DECIMAL(28,8) AS bought,
         if(list_count(sales) = len(sales), list_sum(sales), NULL)::DECIMAL(28,8) AS sold,
         if(closing_qty = 0, 0, round(closing_qty * c.unit_price, 8))::DECIMAL(28,8) AS closing_value
  FROM lines l
  ASOF LEFT JOIN ${accepted_prices} o
    ON o.portfolio_id = l.portfolio_id AND o.name = l.name AND o.date <= l.opening
  ASOF LEFT JOIN ${accepted_prices} c
    ON c.portfolio_id = l.portfolio_id AND c.name = l.name AND c.date <= l.month_end
)
SELECT *, (closing_value - opening_value - bought + sold)::DECIMAL(28,8) AS market_gain FROM valued
