SELECT portfolio_id, count(*) AS months, max(month_end) AS last_month_end,
       regr_slope(net_worth, number) AS monthly_trend,
       regr_intercept(net_worth, number) + monthly_trend * max(number) AS fitted_now,
       fitted_now + 12 * monthly_trend AS forecast_12m
FROM (
  SELECT *, row_number() OVER (PARTITION BY portfolio_id ORDER BY month_end) - 1 AS number
  FROM ${month_end_net_worth}
)
GROUP BY portfolio_id
HAVING count(*) >= 6
