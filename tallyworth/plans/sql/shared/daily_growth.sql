-- Each positive home-currency close divided by the one before.
SELECT feed, code, close_date,
       price_aud::DOUBLE
         / lag(price_aud::DOUBLE) OVER (PARTITION BY feed, code ORDER BY close_date) AS growth
FROM ${home_currency_closes}
WHERE price_aud > 0
QUALIFY growth IS NOT NULL
