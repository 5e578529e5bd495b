-- The entries that change a position.
SELECT * FROM ${labelled_entries} WHERE transaction_type IS DISTINCT FROM 'loan interest'
