WITH pairs AS (
  SELECT n.portfolio_id, n.export_id, o.export_id AS previous_export_id
  FROM ${candidate_exports} n
  JOIN ${candidate_exports} o ON o.portfolio_id = n.portfolio_id AND o.turn = n.turn - 1
), signed AS (
  SELECT p.*, sheet, line, 1 AS weight FROM pairs p JOIN ${raw_lines} l ON l.export_id = p.export_id
  UNION ALL
  SELECT p.*, sheet, line, -1 FROM pairs p JOIN ${raw_lines} l ON l.export_id = p.previous_export_id
)
SELECT * EXCLUDE (weight), sum(weight)::BIGINT AS count_change
FROM signed
GROUP BY ALL
HAVING count_change <> 0
