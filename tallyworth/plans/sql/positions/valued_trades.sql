SELECT entry_id, portfolio_id, date, name, account_class, qty, unit_price, injection
FROM ${value_trades}
