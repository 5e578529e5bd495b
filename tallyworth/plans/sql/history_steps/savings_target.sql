SELECT portfolio_id, date, savings_change, savings_target FROM ${balance_history}
