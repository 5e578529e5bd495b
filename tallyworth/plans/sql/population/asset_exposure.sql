SELECT code, count(*) AS holders, sum(units)::DECIMAL(28,8) AS qty, sum(worth)::DECIMAL(28,8) AS amount,
       sum(on_loan)::DECIMAL(28,8) AS leveraged_amount,
       first(portfolio_id ORDER BY worth DESC, portfolio_id) AS top_portfolio_id,
       max(worth)::DOUBLE / sum(worth) AS top_share
FROM (
  SELECT code, portfolio_id, sum(qty) AS units, sum(amount) AS worth,
         sum(if(account_class = 'leveraged', amount, 0)) AS on_loan
  FROM ${current_holdings} JOIN ${asset_attributes} USING (portfolio_id, name)
  WHERE amount > 0 AND unit_type <> 'dollars' AND code IS NOT NULL
  GROUP BY ALL
)
GROUP BY code
