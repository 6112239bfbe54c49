"""Readers for the operator's tables, archives and feeds, and storage for job outputs."""
