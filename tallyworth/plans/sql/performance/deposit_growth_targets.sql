SELECT d.*, sum(deposit)::DECIMAL(28,8) AS deposited,
       sum(deposit::DOUBLE * pow(1.05::DOUBLE, (d.date - t.date) / 365)) AS target_5,
       sum(deposit::DOUBLE * pow(1.1::DOUBLE, (d.date - t.date) / 365)) AS target_10
FROM (SELECT DISTINCT portfolio_id, date FROM asset_values) d
JOIN (
  SELECT portfolio_id, date, sum(injection) AS deposit
  FROM ${valued_trades} WHERE injection IS NOT NULL GROUP BY ALL
) t ON t.portfolio_id = d.portfolio_id AND t.date <= d.date
GROUP BY d.portfolio_id, d.date
