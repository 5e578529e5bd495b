SELECT * FROM ${current_holdings}
ORDER BY portfolio_id, amount DESC NULLS LAST, name, account_class, unit_type
