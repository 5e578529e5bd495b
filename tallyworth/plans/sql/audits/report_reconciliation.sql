SELECT *, (holdings_total - history_total)::DECIMAL(28,8) AS difference,
       coalesce(abs(difference) <= 0.01, false) AS agrees
FROM (
  SELECT portfolio_id, date, coalesce(held, 0)::DECIMAL(28,8) AS holdings_total,
         (coalesce(bank_cash, 0) - coalesce(owed_cash, 0) + index_value + speculative_value
           + leveraged_value)::DECIMAL(28,8) AS history_total
  FROM ${valuation_date}
  LEFT JOIN (SELECT portfolio_id, sum(amount) AS held FROM ${current_holdings} GROUP BY ALL)
    USING (portfolio_id)
  LEFT JOIN ${balance_history} USING (portfolio_id, date)
)
