WITH pairs AS (
  SELECT DISTINCT a.feed AS feed_a, a.code AS code_a, b.feed AS feed_b, b.code AS code_b
  FROM ${quote_universe} a JOIN ${quote_universe} b USING (portfolio_id)
  WHERE (a.feed, a.code) < (b.feed, b.code)
)
SELECT feed_a, code_a, feed_b, code_b, count(*) AS days,
       if(min(a.growth) < max(a.growth) AND min(b.growth) < max(b.growth),
          corr(ln(a.growth), ln(b.growth)), NULL) AS correlation
FROM pairs
JOIN ${daily_growth} a ON a.feed = feed_a AND a.code = code_a
JOIN ${daily_growth} b ON b.feed = feed_b AND b.code = code_b AND b.close_date = a.close_date
GROUP BY feed_a, code_a, feed_b, code_b
HAVING count(*) >= 30
