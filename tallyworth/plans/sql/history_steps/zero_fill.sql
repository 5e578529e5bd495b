SELECT portfolio_id, date, coalesce(bank_cash, 0) AS bank_cash,
       coalesce(injection, 0) AS injection
FROM ${align_series}
