WITH responses AS (
  SELECT feed, make_timestamp(epoch_us(fetched_at))::DATE AS fetch_date, payload_id, count(*) AS copies
  FROM quote_payloads
  GROUP BY ALL
), yields AS (
  SELECT payload_id, count(DISTINCT place) AS found FROM ${stored_quotes} GROUP BY payload_id
)
SELECT feed, fetch_date, count(*) AS responses, (sum(copies) - count(*))::BIGINT AS repeats,
       coalesce(sum(found), 0)::BIGINT AS quotes, count(*) - count(found) AS failed,
       (count(*) - count(found)) / count(*) AS failure_rate
FROM responses LEFT JOIN yields USING (payload_id)
GROUP BY feed, fetch_date
