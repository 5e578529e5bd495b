SELECT portfolio_id, name, unit_price FROM asset_info JOIN ${owned_quotes} USING (portfolio_id, code)
