WITH used AS (
  SELECT * FROM ${current_holdings} JOIN ${listings} USING (portfolio_id, name)
  WHERE unit_type <> 'dollars'
), results AS (
  SELECT portfolio_id, sum(amount::DOUBLE * (growth - 1)) AS result,
         count(*) OVER (PARTITION BY portfolio_id) AS days,
         row_number() OVER (PARTITION BY portfolio_id ORDER BY result) AS place
  FROM used JOIN ${daily_growth} USING (feed, code)
  GROUP BY portfolio_id, close_date
)
SELECT portfolio_id, days, exposure, -max(result) AS var_95, -avg(result) AS expected_shortfall
FROM results
JOIN (SELECT portfolio_id, sum(amount)::DECIMAL(28,8) AS exposure FROM used GROUP BY ALL)
  USING (portfolio_id)
WHERE days >= 20 AND place <= (days + 19) // 20
GROUP BY ALL
