WITH votes AS (
  SELECT code, date_trunc('month', date)::DATE AS month, unit_price
  FROM ${accepted_prices} JOIN ${asset_attributes} USING (portfolio_id, name)
  WHERE unit_price > 0 AND code IS NOT NULL AND code NOT IN (SELECT code FROM ${quote_history})
  QUALIFY row_number() OVER (PARTITION BY portfolio_id, code, month ORDER BY date DESC, name) = 1
)
SELECT code, month, count(*) AS votes, min(unit_price) AS low_price,
       list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS consensus_price,
       max(unit_price) AS high_price
FROM votes
GROUP BY code, month
