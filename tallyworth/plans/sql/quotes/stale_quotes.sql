WITH priced AS (
  SELECT feed, code,
         CASE WHEN feed <> 'us' THEN close_date
              WHEN rate_date IS NOT NULL THEN least(close_date, rate_date) END AS close_date
  FROM ${stream_latest_quotes},
       (SELECT max(close_date) AS rate_date
        FROM ${stream_latest_quotes} WHERE feed = 'fx' AND code = 'AUDUSD')
)
SELECT feed, code, portfolios, close_date, (DATE '2020-12-31' - close_date)::INTEGER AS days_old
FROM (SELECT DISTINCT feed, code, portfolios FROM ${quote_universe})
LEFT JOIN priced USING (feed, code)
WHERE days_old IS NULL OR days_old > 7
