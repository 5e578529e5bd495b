-- The month ends from a portfolio's first movement or price up to its valuation date.
SELECT portfolio_id, month_end
FROM (
  SELECT portfolio_id, v.date AS valued_on,
         last_day(unnest(generate_series(date_trunc('month', first_day), v.date, INTERVAL 1 MONTH)))
           AS month_end
  FROM (
    SELECT portfolio_id, min(date) AS first_day
    FROM (SELECT portfolio_id, date FROM ${movements}
          UNION ALL SELECT portfolio_id, date FROM asset_values)
    GROUP BY portfolio_id
  )
  JOIN ${valuation_date} v USING (portfolio_id)
)
WHERE month_end <= valued_on
