SELECT portfolio_id, date, liabilities, net_worth, lvr FROM ${balance_history}
