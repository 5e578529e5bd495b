WITH sets AS (
  SELECT *, count(*) OVER (PARTITION BY code) AS holders
  FROM (SELECT DISTINCT portfolio_id, code FROM asset_info WHERE code IS NOT NULL)
)
SELECT a.code AS code_a, b.code AS code_b, count(*) AS both_count,
       a.holders AS count_a, b.holders AS count_b,
       count(*) * (SELECT count(DISTINCT portfolio_id) FROM sets) / (a.holders * b.holders) AS lift
FROM sets a JOIN sets b ON a.portfolio_id = b.portfolio_id AND a.code < b.code
GROUP BY a.code, b.code, a.holders, b.holders
HAVING count(*) >= 3
