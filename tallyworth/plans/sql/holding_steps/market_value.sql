SELECT *, round(qty * unit_price, 8)::DECIMAL(28,8) AS market_value FROM ${price_positions}
