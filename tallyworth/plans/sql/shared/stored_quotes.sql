-- Every usable quote of every stored row.
WITH bodies AS (
  SELECT * REPLACE (if(json_valid(body), body, NULL) AS body),
         make_timestamp(epoch_us(fetched_at)) AS fetched
  FROM quote_payloads
), series AS (
  SELECT *, if(feed = 'fx', body -> '$."Time Series FX (Daily)"', body -> '$."Time Series (Daily)"') AS bars
  FROM bodies WHERE feed IN ('fx', 'us')
), records AS (
  SELECT feed, payload_id, fetched, unnest(list) AS record, generate_subscripts(list, 1) AS place
  FROM (SELECT *, json_extract(body, '$.data[*]') AS list FROM bodies)
), texts AS (
  SELECT feed, payload_id, fetched, code, generate_subscripts(json_keys(bars), 1) AS place,
         unnest(json_keys(bars)) AS day,
         json_extract_string(unnest(json_extract(bars, '$.*')), '$."4. close"') AS price
  FROM series
  UNION ALL
  SELECT feed, payload_id, fetched, record ->> 'code', place,
         left(record ->> 'close_date', 10), record ->> 'close_price'
  FROM records WHERE feed = 'asx'
  UNION ALL
  SELECT feed, payload_id, fetched, record ->> 'symbol', place,
         strftime(fetched, '%Y-%m-%d'), record ->> '$.quote.AUD.price'
  FROM records WHERE feed = 'crypto'
)
SELECT feed, code, try_cast(day AS DATE) AS close_date,
       try_cast(price AS DECIMAL(17,8)) AS close_price, payload_id, fetched, place
FROM texts
WHERE code IS NOT NULL AND regexp_full_match(day, '\d{4}-\d\d-\d\d') AND close_date IS NOT NULL
  AND close_price > 0
