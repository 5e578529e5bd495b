SELECT portfolio_id, date, l.liabilities,
       if(l.liabilities > 0, loan_principal - l.liabilities, 0)::DECIMAL(28,8) AS principal_repaid,
       interest_paid,
       (coalesce(leveraged_value, 0) - interest_paid)::DECIMAL(28,8) AS leveraged_net,
       leveraged_net::DOUBLE * 100 / nullif(loan_principal, 0) AS leveraged_base100,
       if(date < loan_start, 0, 100 * pow(1.07::DOUBLE, (date - loan_start) / 365)) AS loan_target_7,
       if(date < loan_start, 0, 100 * pow(1.1::DOUBLE, (date - loan_start) / 365)) AS loan_target_10
FROM ${attach_liabilities} l
JOIN ${cumulative_interest} USING (portfolio_id, date)
LEFT JOIN ${value_by_class_wide} USING (portfolio_id, date)
JOIN ${settings} USING (portfolio_id)
