-- DuckDB divides decimals as doubles, so the mean is rounded in whole hundred-millionths.
SELECT portfolio_id, date, name,
       ((sign(units) * ((2 * abs(units) + n) // (2 * n)))::DECIMAL(28,0) * 0.00000001)::DECIMAL(28,8)
         AS mean_value
FROM (
  SELECT portfolio_id, date, name, sum((market_value * 100000000)::HUGEINT) AS units, count(*) AS n
  FROM ${valued_positions}
  GROUP BY ALL
)
