-- DuckDB divides decimals as doubles, so the quotient is rounded in whole hundred-millionths.
WITH rated AS (
  SELECT c.feed, c.code, c.close_date, c.close_price, r.close_date AS fx_date, r.close_price AS fx_rate,
         (c.close_price::DECIMAL(28,8) * 100000000)::HUGEINT AS price,
         (r.close_price::DECIMAL(28,8) * 100000000)::HUGEINT AS rate
  FROM (FROM ${quote_history} WHERE feed = 'us') c
  ASOF LEFT JOIN (FROM ${quote_history} WHERE feed = 'fx' AND code = 'AUDUSD') r
    ON r.close_date <= c.close_date
)
SELECT * EXCLUDE (price, rate),
       (((200000000 * price + rate) // (2 * rate))::DECIMAL(28,0) * 0.00000001)::DECIMAL(28,8)
         AS price_aud
FROM rated
UNION ALL
SELECT feed, code, close_date, close_price, NULL, NULL, close_price
FROM ${quote_history}
WHERE feed IN ('asx', 'crypto')
