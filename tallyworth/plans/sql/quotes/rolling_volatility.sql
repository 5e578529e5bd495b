SELECT feed, code, close_date, close_price,
       if(count(*) OVER recent = 20, avg(close_price) OVER recent, NULL) AS moving_average,
       if(count(change) OVER recent = 20, stddev_samp(change) OVER recent, NULL) AS volatility
FROM (
  SELECT *,
         ln(close_price::DOUBLE / lag(close_price) OVER (PARTITION BY feed, code ORDER BY close_date))
           AS change
  FROM ${quote_history}
)
WINDOW recent AS (PARTITION BY feed, code ORDER BY close_date ROWS 19 PRECEDING)
