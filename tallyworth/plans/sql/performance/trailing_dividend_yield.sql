SELECT *, if(market_value > 0, dividends::DOUBLE / market_value, NULL) AS dividend_yield
FROM (
  SELECT v.*, coalesce(sum(qty), 0)::DECIMAL(28,8) AS dividends, count(entry_id) AS payments
  FROM (
    SELECT portfolio_id, account_class, month_end,
           coalesce(sum(market_value), 0)::DECIMAL(28,8) AS market_value
    FROM ${month_end_positions} WHERE unit_type <> 'dollars' GROUP BY ALL
  ) v
  LEFT JOIN (FROM ledger_entries WHERE unit_type = 'dollars' AND transaction_type = 'dividend') d
    ON d.portfolio_id = v.portfolio_id AND d.account_class = v.account_class
   AND d.date BETWEEN month_end - 364 AND month_end
  GROUP BY ALL
)
