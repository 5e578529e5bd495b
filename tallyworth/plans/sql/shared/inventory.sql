-- The net trades of each asset position, gone through one by one.
WITH RECURSIVE trades AS (
  SELECT f.* EXCLUDE (entries), p.unit_price,
         row_number() OVER (
           PARTITION BY f.portfolio_id, f.name, account_class, unit_type ORDER BY f.date) AS turn
  FROM ${daily_flows} f
  ASOF LEFT JOIN ${accepted_prices} p
    ON p.portfolio_id = f.portfolio_id AND p.name = f.name AND p.date <= f.date
  WHERE unit_type <> 'dollars' AND qty <> 0
), walk AS (
  SELECT *, greatest(qty, 0)::DECIMAL(28,8) AS qty_held, 0::DECIMAL(28,8) AS drawn,
         if(qty > 0, unit_price::DOUBLE, NULL) AS average_cost
  FROM trades WHERE turn = 1
  UNION ALL
  SELECT t.*, greatest(w.qty_held + t.qty, 0), least(greatest(-t.qty, 0), w.qty_held),
         CASE WHEN w.qty_held + t.qty <= 0 THEN NULL
              WHEN t.qty < 0 THEN w.average_cost
              WHEN w.qty_held = 0 THEN t.unit_price::DOUBLE
              ELSE (w.qty_held * w.average_cost + t.qty::DOUBLE * t.unit_price) / (w.qty_held + t.qty)
         END
  FROM walk w JOIN trades t USING (portfolio_id, name, account_class, unit_type)
  WHERE t.turn = w.turn + 1
)
SELECT *, sum(greatest(qty, 0)) OVER so_far AS bought, sum(drawn) OVER so_far AS sold
FROM walk
WINDOW so_far AS (PARTITION BY portfolio_id, name, account_class, unit_type ORDER BY date)
