"""Column expressions: exact money arithmetic, calendar helpers and the report formulas."""
