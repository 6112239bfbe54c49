"""Network-wide demand: the hourly table, model features and serving lookups."""
