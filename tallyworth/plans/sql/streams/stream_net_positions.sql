SELECT portfolio_id, name, account_class, unit_type, sum(qty)::DECIMAL(28,8) AS qty,
       count(*) AS entries, min(date) AS first_date, max(date) AS last_date
FROM ${movements}
GROUP BY ALL
