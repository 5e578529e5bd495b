SELECT p.portfolio_id, p.date, p.name, p.feed, p.code, close_date, unit_price,
       price_aud AS market_price, (unit_price - price_aud)::DECIMAL(28,8) AS difference
FROM (FROM ${accepted_prices} JOIN ${listings} USING (portfolio_id, name)) p
ASOF JOIN (FROM ${home_currency_closes} WHERE price_aud IS NOT NULL) c
  ON c.feed = p.feed AND c.code = p.code AND c.close_date <= p.date
WHERE p.date - close_date <= 7 AND abs(unit_price - price_aud) * 20 > price_aud
