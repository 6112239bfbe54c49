"""Station-level demand: hourly flows, model features and recent history."""
