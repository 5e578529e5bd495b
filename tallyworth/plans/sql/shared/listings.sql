-- The smallest feed and code that an asset asks for.
SELECT * FROM ${feed_requests}
WHERE name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY portfolio_id, name ORDER BY feed, code) = 1
