SELECT portfolio_id, date,
       list(concat_ws('|', name, account_class, unit_type) ORDER BY name, account_class, unit_type)
         AS labels,
       list(qty_cum ORDER BY name, account_class, unit_type) AS quantities
FROM (SELECT DISTINCT portfolio_id, date FROM ${movements})
JOIN (SELECT DISTINCT portfolio_id, name, account_class, unit_type FROM ${movements})
  USING (portfolio_id)
LEFT JOIN ${running_position} USING (portfolio_id, date, name, account_class, unit_type)
GROUP BY portfolio_id, date
