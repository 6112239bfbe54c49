"""Corpus preprocessing for LLM training: filtering, deduplication, tokenization and packing.

Each operator has its own module, takes DataFrames and returns a DataFrame; ``queries`` applies the
operators to the tables in a data directory. Operators read only the columns they specify, so extra
columns never cause name collisions. The rest of the library does not depend on this package.
"""
