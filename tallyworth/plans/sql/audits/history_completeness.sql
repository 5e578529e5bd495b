WITH open AS (
  SELECT portfolio_id, d.date, name, account_class, unit_type
  FROM ${report_dates} d JOIN ${daily_flows} f USING (portfolio_id)
  WHERE f.date <= d.date
  GROUP BY ALL
  HAVING sum(qty) <> 0
), unvalued AS (
  FROM open ANTI JOIN ${valued_positions} USING (portfolio_id, date, name, account_class, unit_type)
), unrecorded AS (
  SELECT portfolio_id, d.date, name
  FROM ${report_dates} d JOIN cash_accounts c USING (portfolio_id)
  WHERE name IS NOT NULL AND amount IS NOT NULL
  GROUP BY ALL
  HAVING min(c.date) < d.date AND max(c.date) > d.date AND NOT bool_or(c.date = d.date)
), counted AS (
  SELECT *,
         (SELECT count(*) FROM open r WHERE r.portfolio_id = d.portfolio_id AND r.date = d.date)
           AS open_positions,
         (SELECT count(*) FROM unvalued r WHERE r.portfolio_id = d.portfolio_id AND r.date = d.date)
           AS unvalued_positions,
         (SELECT count(*) FROM ${valued_trades} r
          WHERE r.portfolio_id = d.portfolio_id AND r.date = d.date AND unit_price IS NULL)
           AS unpriced_trades,
         (SELECT count(*) FROM unrecorded r WHERE r.portfolio_id = d.portfolio_id AND r.date = d.date)
           AS unrecorded_accounts,
         NOT EXISTS (FROM liabilities r
                     WHERE r.portfolio_id = d.portfolio_id AND r.date = d.date AND amount IS NOT NULL)
           AS loan_missing
  FROM ${report_dates} d
)
SELECT *, unvalued_positions + unpriced_trades + unrecorded_accounts = 0 AND NOT loan_missing AS complete
FROM counted
