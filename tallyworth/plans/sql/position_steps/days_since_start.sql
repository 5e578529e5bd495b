SELECT *, (date - min(date) OVER (PARTITION BY portfolio_id))::INTEGER AS days
FROM (SELECT DISTINCT portfolio_id, date FROM ${valued_positions})
