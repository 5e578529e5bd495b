SELECT portfolio_id, (year(date) + if(month(date) >= 7, 1, 0))::INTEGER AS tax_year,
       coalesce(sum(amount) FILTER (kind = 'dividend'), 0)::DECIMAL(28,8) AS dividends,
       coalesce(-sum(amount) FILTER (kind = 'loan interest'), 0)::DECIMAL(28,8) AS interest,
       coalesce(sum(amount) FILTER (kind = 'short'), 0)::DECIMAL(28,8) AS short_gains,
       coalesce(sum(amount) FILTER (kind = 'long'), 0)::DECIMAL(28,8) AS long_gains,
       count(*) FILTER (kind IN ('short', 'long') AND amount IS NULL) AS unpriced_matches
FROM (
  SELECT portfolio_id, date, transaction_type AS kind, qty AS amount
  FROM ledger_entries
  WHERE date IS NOT NULL AND unit_type = 'dollars' AND transaction_type IN ('dividend', 'loan interest')
  UNION ALL
  SELECT portfolio_id, sell_date, if(days_held <= 365, 'short', 'long'), gain
  FROM ${fifo_realised_gains}
)
GROUP BY ALL
