WITH asset_values AS (SELECT * FROM ${price_list_upsert})
SELECT * FROM ${inline current_holdings}
