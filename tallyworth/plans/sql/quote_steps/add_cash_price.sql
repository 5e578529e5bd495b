SELECT * FROM ${name_quotes}
UNION ALL SELECT DISTINCT portfolio_id, 'cash', 1::DECIMAL(17,8) FROM asset_info
