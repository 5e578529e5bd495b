SELECT * FROM ${balance_history}
