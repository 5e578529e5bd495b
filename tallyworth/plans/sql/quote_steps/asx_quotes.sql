SELECT * FROM ${conform_quotes} WHERE feed = 'asx'
