WITH parts AS (
  SELECT * REPLACE (coalesce(index_value, 0) AS index_value,
                    coalesce(speculative_value, 0) AS speculative_value,
                    coalesce(leveraged_value, 0) AS leveraged_value)
  FROM ${loan_series}
  LEFT JOIN ${savings_series} USING (portfolio_id, date)
  LEFT JOIN ${value_by_class_wide} USING (portfolio_id, date)
  JOIN ${settings} USING (portfolio_id)
), totals AS (
  SELECT *,
         (coalesce(bank_cash, 0) - coalesce(owed_cash, 0) + index_value + speculative_value
           + leveraged_value - liabilities)::DECIMAL(28,8) AS net_worth,
         (coalesce(bank_cash, 0) + coalesce(injected, 0) + interest_paid + principal_repaid
           - coalesce(owed_cash, 0))::DECIMAL(28,8) AS savings_total
  FROM parts
)
SELECT portfolio_id, date, index_value, speculative_value, leveraged_value, liabilities, net_worth,
       liabilities::DOUBLE / nullif(net_worth + liabilities, 0) AS lvr,
       principal_repaid, interest_paid, leveraged_net, savings_total,
       (savings_total - opening_savings)::DECIMAL(28,8) AS savings_change,
       bank_cash, injected, owed_cash, savings_target,
       (net_worth - first_value(net_worth) OVER (PARTITION BY portfolio_id ORDER BY date))
         ::DECIMAL(28,8) AS net_worth_change,
       (net_worth_change - savings_change)::DECIMAL(28,8) AS capital_gain,
       leveraged_base100, loan_target_7, loan_target_10
FROM totals
