-- The settings of every portfolio with entries or balances, defaults included.
SELECT portfolio_id,
       coalesce(curve_principal, 50000) AS curve_principal,
       coalesce(monthly_target, 2000) AS monthly_target,
       coalesce(opening_savings, 4451) AS opening_savings,
       coalesce(loan_principal, 149949) AS loan_principal,
       coalesce(loan_start, DATE '2019-10-30') AS loan_start
FROM (SELECT portfolio_id FROM ledger_entries UNION SELECT portfolio_id FROM cash_accounts)
LEFT JOIN portfolio_params USING (portfolio_id)
