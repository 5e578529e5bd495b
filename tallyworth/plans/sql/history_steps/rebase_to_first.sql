SELECT portfolio_id, date, net_worth, net_worth_change FROM ${balance_history}
