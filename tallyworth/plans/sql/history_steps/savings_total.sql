SELECT portfolio_id, date, bank_cash, injected, interest_paid, principal_repaid, owed_cash,
       savings_total, savings_change
FROM ${balance_history}
