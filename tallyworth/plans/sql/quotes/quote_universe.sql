SELECT *, count(*) OVER (PARTITION BY feed, code) AS portfolios
FROM (SELECT DISTINCT portfolio_id, feed, code FROM ${feed_requests})
