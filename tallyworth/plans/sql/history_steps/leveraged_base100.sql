SELECT portfolio_id, date, leveraged_net, leveraged_base100 FROM ${balance_history}
