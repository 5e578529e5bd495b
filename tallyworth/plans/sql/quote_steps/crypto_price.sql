SELECT * FROM ${latest_quote} WHERE feed = 'crypto'
