SELECT portfolio_id, date, name, account_class, unit_type, qty_cum
FROM ${running_position}
ORDER BY portfolio_id, date, account_class, name, unit_type
