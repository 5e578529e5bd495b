SELECT d.portfolio_id, d.date, d.name, d.account_class, d.unit_type, qty_cum
FROM (
  SELECT * FROM ${date_spine}
  JOIN (SELECT DISTINCT portfolio_id, name, account_class, unit_type FROM ${movements})
    USING (portfolio_id)
) d
ASOF JOIN ${running_position} USING (portfolio_id, name, account_class, unit_type, date)
