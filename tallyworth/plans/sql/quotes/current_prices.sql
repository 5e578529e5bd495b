SELECT portfolio_id, DATE '2020-12-31' AS date, name, unit_price FROM ${add_cash_price}
