-- DuckDB divides decimals as doubles, so the quotient is rounded in whole hundred-millionths.
SELECT feed, code, close_date,
       if(feed = 'us',
          try_cast(((200000000 * price + rate) // (2 * rate))::DECIMAL(28,0) * 0.00000001
                   AS DECIMAL(17,8)),
          close_price) AS unit_price
FROM (
  SELECT *, (close_price::DECIMAL(28,8) * 100000000)::HUGEINT AS price,
         (SELECT (min(close_price)::DECIMAL(28,8) * 100000000)::HUGEINT
          FROM ${latest_quote} WHERE feed = 'fx' AND code = 'AUDUSD') AS rate
  FROM ${union_quotes}
)
WHERE feed <> 'us' OR rate IS NOT NULL
