-- The ledger with the time of typing as a plain UTC timestamp.
SELECT * REPLACE (make_timestamp(epoch_us(entered_at)) AS entered_at) FROM ledger_entries
