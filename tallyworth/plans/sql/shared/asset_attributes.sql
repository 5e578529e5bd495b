-- The smallest code and the smallest category listed for each asset.
SELECT portfolio_id, name, min(code) AS code, min(category) AS category FROM asset_info GROUP BY ALL
