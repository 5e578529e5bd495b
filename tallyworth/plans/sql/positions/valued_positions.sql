SELECT * FROM ${mark_to_market} v
WHERE date >= DATE '2018-08-03'
   OR EXISTS (FROM ${movements} m WHERE m.portfolio_id = v.portfolio_id AND m.date = v.date)
