SELECT portfolio_id, unnest(generate_series(DATE '2018-08-03', date, INTERVAL 1 DAY))::DATE AS date
FROM ${valuation_date}
