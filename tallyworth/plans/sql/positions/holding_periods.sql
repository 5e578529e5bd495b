WITH sided AS (
  SELECT *, CASE WHEN qty_cum > 0 THEN 'held' WHEN qty_cum < 0 THEN 'oversold' END AS side
  FROM ${running_position}
), runs AS (
  SELECT *,
         row_number() OVER (PARTITION BY portfolio_id, name, account_class, unit_type ORDER BY date)
           - row_number() OVER (
               PARTITION BY portfolio_id, name, account_class, unit_type, side ORDER BY date) AS run
  FROM sided
)
SELECT portfolio_id, name, account_class, unit_type, min(date) AS opened_on,
       last(next_date ORDER BY date) AS closed_on, side,
       if(side = 'held', max(qty_cum), min(qty_cum)) AS peak_qty, sum(entries)::BIGINT AS entries
FROM runs
WHERE side IS NOT NULL
GROUP BY portfolio_id, name, account_class, unit_type, side, run
