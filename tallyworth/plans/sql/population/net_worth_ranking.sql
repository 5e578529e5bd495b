SELECT *, lag(place) OVER (PARTITION BY portfolio_id ORDER BY month_end) - place AS places_gained
FROM (
  SELECT portfolio_id, month_end, net_worth, count(*) OVER (PARTITION BY month_end) AS peers,
         rank() OVER (PARTITION BY month_end ORDER BY net_worth DESC) AS place,
         (rank() OVER (PARTITION BY month_end ORDER BY net_worth) - 1) / peers AS share_below
  FROM ${month_end_net_worth}
)
