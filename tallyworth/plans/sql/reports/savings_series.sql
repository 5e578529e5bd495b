SELECT portfolio_id, date, bank_cash, injected, owed_cash,
       monthly_target::DOUBLE * (date - min(date) OVER (PARTITION BY portfolio_id)) * 12 / 365
         AS savings_target
FROM (SELECT * FROM ${carry_savings} FULL JOIN ${owed_cash} USING (portfolio_id, date))
JOIN ${settings} USING (portfolio_id)
