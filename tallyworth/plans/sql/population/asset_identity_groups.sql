WITH RECURSIVE cleaned AS (
  SELECT portfolio_id,
         translate(trim(COLUMNS('^(name|code)$'), ' ' || chr(9) || chr(160)),
                   'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
  FROM asset_info
), links AS (
  SELECT * FROM cleaned WHERE name <> '' AND code <> ''
), pairs AS (
  SELECT DISTINCT name, code FROM links
), reached AS (
  SELECT code, code AS other FROM pairs
  UNION
  SELECT b.code, r.other
  FROM reached r JOIN pairs a ON a.code = r.code JOIN pairs b ON b.name = a.name
  WHERE r.other < b.code
), grouped AS (
  SELECT code, min(other) AS group_code FROM reached GROUP BY code
)
SELECT *
FROM grouped
JOIN (
  SELECT group_code, count(DISTINCT code) AS group_codes, count(DISTINCT name) AS group_names,
         count(DISTINCT portfolio_id) AS group_portfolios
  FROM links JOIN grouped USING (code)
  GROUP BY group_code
) USING (group_code)
