SELECT portfolio_id, max(date) AS date FROM asset_values WHERE date IS NOT NULL GROUP BY portfolio_id
