"""Per-site housekeeping plans derived from a file listing. Listed files are never modified."""
