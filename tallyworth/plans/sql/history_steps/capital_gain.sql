SELECT portfolio_id, date, net_worth_change, savings_change, capital_gain FROM ${balance_history}
