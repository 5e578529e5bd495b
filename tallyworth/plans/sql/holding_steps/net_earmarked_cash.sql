SELECT b.* REPLACE ((qty - if(name = 'main bank', coalesce(earmark, 0), 0))::DECIMAL(28,8) AS qty)
FROM ${bank_holdings} b LEFT JOIN ${earmarked_cash} USING (portfolio_id)
WHERE b.qty IS DISTINCT FROM 0
