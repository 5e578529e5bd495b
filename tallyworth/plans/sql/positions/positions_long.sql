SELECT * EXCLUDE (qty, entries) FROM ${running_position}
