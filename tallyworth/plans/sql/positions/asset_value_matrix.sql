SELECT portfolio_id, date,
       list(name ORDER BY name) AS names, list(mean_value ORDER BY name) AS mean_values
FROM (SELECT DISTINCT portfolio_id, date FROM ${valued_positions})
JOIN (SELECT DISTINCT portfolio_id, name FROM ${valued_positions}) USING (portfolio_id)
LEFT JOIN ${mean_asset_values} USING (portfolio_id, date, name)
GROUP BY portfolio_id, date
