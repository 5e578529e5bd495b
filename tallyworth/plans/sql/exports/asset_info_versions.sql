WITH exports AS (
  SELECT export_id, make_timestamp(epoch_us(modified_at)) AS stamped,
         row_number() OVER in_turn AS number, lead(stamped) OVER in_turn AS superseded
  FROM ${candidate_exports}
  WHERE asset_info_csv IS NOT NULL
  WINDOW in_turn AS (PARTITION BY portfolio_id ORDER BY turn)
), listed AS (
  SELECT * FROM ${judged_lines} JOIN exports USING (export_id)
  WHERE sheet = 'asset_info' AND status = 'ok' AND name IS NOT NULL
  QUALIFY line_no = max(line_no) OVER (PARTITION BY export_id, name)
), runs AS (
  SELECT *,
         number - row_number() OVER (
           PARTITION BY portfolio_id, name, code, exchange, category ORDER BY number) AS run
  FROM listed
)
SELECT portfolio_id, name,
       row_number() OVER (PARTITION BY portfolio_id, name ORDER BY min(number)) AS version,
       code, exchange, category, first(export_id ORDER BY number) AS export_id,
       min(stamped) AS valid_from, last(superseded ORDER BY number) AS valid_to
FROM runs
GROUP BY portfolio_id, name, code, exchange, category, run
