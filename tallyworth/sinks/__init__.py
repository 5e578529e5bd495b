"""Writers for dashboard files and keyed tables that support upserts."""
