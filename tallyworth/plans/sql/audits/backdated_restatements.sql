WITH typed AS (
  SELECT *, make_timestamp(epoch_us(entered_at))::DATE AS typed_on FROM ${movements}
), late AS (
  SELECT DISTINCT portfolio_id, name, account_class, unit_type, month_end
  FROM (
    SELECT *,
           last_day(unnest(generate_series(date_trunc('month', date), typed_on, INTERVAL 1 MONTH)))
             AS month_end
    FROM typed
  )
  WHERE month_end < typed_on
)
SELECT portfolio_id, name, account_class, unit_type, month_end,
       count(*) FILTER (typed_on > month_end) AS late_entries,
       sum(if(typed_on <= month_end, qty, 0))::DECIMAL(28,8) AS qty_reported,
       sum(qty)::DECIMAL(28,8) AS qty_restated
FROM late JOIN typed USING (portfolio_id, name, account_class, unit_type)
WHERE date <= month_end
GROUP BY portfolio_id, name, account_class, unit_type, month_end
