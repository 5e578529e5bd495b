SELECT * FROM ${current_holdings}
