SELECT *, if(transaction_type = 'loan interest', 'interest', 'rest') AS side FROM ${typed_entries}
