SELECT * FROM ${typed_entries} WHERE COLUMNS(*) IS NOT NULL
