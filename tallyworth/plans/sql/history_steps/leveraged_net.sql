SELECT portfolio_id, date, leveraged_value, interest_paid, leveraged_net FROM ${balance_history}
