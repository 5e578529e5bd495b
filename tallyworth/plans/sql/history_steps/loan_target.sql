SELECT portfolio_id, date, leveraged_base100, loan_target_7, loan_target_10 FROM ${balance_history}
