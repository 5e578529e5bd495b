SELECT portfolio_id, name, account_class, unit_type, date, qty, qty_held, average_cost
FROM ${inventory}
