"""Data access: read stored tables in full, by time range, or with SQL."""
