SELECT portfolio_id, kind AS category, count(*) AS holdings, sum(worth)::DECIMAL(28,8) AS amount,
       sum(worth)::DOUBLE / sum(sum(worth)) OVER (PARTITION BY portfolio_id) AS share,
       first(name ORDER BY worth DESC, name NULLS LAST) AS largest_name, max(worth) AS largest_amount
FROM (
  SELECT portfolio_id, name, amount AS worth,
         if(unit_type = 'dollars', 'cash', coalesce(category, 'unknown')) AS kind
  FROM ${current_holdings} LEFT JOIN ${asset_attributes} USING (portfolio_id, name)
  WHERE amount > 0
)
GROUP BY portfolio_id, kind
