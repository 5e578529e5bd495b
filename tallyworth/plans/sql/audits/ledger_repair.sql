WITH repeats AS (
  WITH ledger_entries AS (SELECT * FROM ${repaired_entries})
  SELECT entry_id, first_entry_id AS duplicate_of FROM ${inline duplicate_entries}
)
SELECT * EXCLUDE (entered_at, changed),
       CASE WHEN duplicate_of IS NOT NULL THEN 'dropped' WHEN changed THEN 'repaired' ELSE 'kept' END
         AS action
FROM ${repaired_entries} LEFT JOIN repeats USING (entry_id)
