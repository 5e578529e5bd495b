SELECT * FROM ${typed_entries} WHERE transaction_type IN ('buy', 'sell', 'proceeds from sale')
