SELECT portfolio_id, date, liabilities, principal_repaid FROM ${balance_history}
