WITH twinned AS (
  SELECT entry_id, portfolio_id, epoch_us(entered_at) AS typed,
         min(entry_id) OVER (
           PARTITION BY portfolio_id, date, name, account_class, unit_type, transaction_type, qty
         ) AS twins
  FROM ledger_entries
), linked AS (
  SELECT *, lag(entry_id) OVER in_turn AS previous_entry_id,
         coalesce(typed - lag(typed) OVER in_turn <= 60000000, false) AS is_repeat
  FROM twinned
  WINDOW in_turn AS (PARTITION BY twins ORDER BY typed, entry_id)
), chained AS (
  SELECT *, count_if(NOT is_repeat) OVER (PARTITION BY twins ORDER BY typed, entry_id) AS chain
  FROM linked
)
SELECT entry_id, portfolio_id, previous_entry_id,
       first_value(entry_id) OVER (PARTITION BY twins, chain ORDER BY typed, entry_id) AS first_entry_id
FROM chained
QUALIFY is_repeat
