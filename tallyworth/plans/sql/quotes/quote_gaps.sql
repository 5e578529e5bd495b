WITH days AS (
  SELECT *, close_date = max(close_date) OVER (PARTITION BY feed) AS is_last
  FROM (SELECT DISTINCT feed, close_date FROM ${quote_history})
), grid AS (
  SELECT *, count(close_price) OVER (PARTITION BY feed, code ORDER BY close_date) AS closes_so_far
  FROM days
  JOIN (SELECT DISTINCT feed, code FROM ${quote_history}) USING (feed)
  LEFT JOIN ${quote_history} USING (feed, code, close_date)
)
SELECT feed, code, min(close_date) AS gap_start, max(close_date) AS gap_end,
       count(*) AS missing_days, bool_or(is_last) AS ongoing
FROM grid
WHERE close_price IS NULL AND closes_so_far > 0
GROUP BY feed, code, closes_so_far
