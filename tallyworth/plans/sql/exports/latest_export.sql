SELECT portfolio_id, export_id, file_name, make_timestamp(epoch_us(modified_at)) AS modified_at,
       turn AS candidates
FROM ${candidate_exports}
QUALIFY turn = max(turn) OVER (PARTITION BY portfolio_id)
