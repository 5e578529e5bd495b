SELECT portfolio_id, name, account_class, unit_type, date,
       sum(qty)::DECIMAL(28,8) AS qty, count(*) AS entries
FROM ${movements}
GROUP BY ALL
