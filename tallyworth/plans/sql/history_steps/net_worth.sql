SELECT portfolio_id, date, bank_cash, owed_cash, index_value, speculative_value, leveraged_value,
       liabilities, net_worth
FROM ${balance_history}
