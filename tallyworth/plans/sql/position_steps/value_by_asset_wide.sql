SELECT portfolio_id, date,
       list(name ORDER BY name) AS names, list(mean_value ORDER BY name) AS mean_values
FROM ${mean_asset_values}
GROUP BY portfolio_id, date
