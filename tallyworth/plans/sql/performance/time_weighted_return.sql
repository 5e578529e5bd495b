WITH valued AS (
  SELECT *, dense_rank() OVER (PARTITION BY portfolio_id, account_class ORDER BY date) AS turn
  FROM ${valued_positions}
  WHERE unit_price > 0 AND unit_type <> 'dollars'
), periods AS (
  SELECT portfolio_id, account_class, n.date, count(o.qty_cum) AS positions,
         coalesce(sum(o.qty_cum * n.unit_price)::DOUBLE / sum(o.qty_cum * o.unit_price), 1)
           AS period_growth
  FROM valued n
  LEFT JOIN (SELECT * REPLACE (turn + 1 AS turn) FROM valued WHERE qty_cum > 0) o
    USING (portfolio_id, account_class, name, unit_type, turn)
  GROUP BY ALL
)
SELECT *,
       100 * product(period_growth) OVER (PARTITION BY portfolio_id, account_class ORDER BY date)
         AS growth_index
FROM periods
