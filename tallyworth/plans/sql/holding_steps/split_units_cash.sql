SELECT *, if(unit_type = 'dollars', 'cash', 'units') AS side FROM ${typed_entries}
