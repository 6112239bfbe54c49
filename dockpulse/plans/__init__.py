"""The jobs, by subject.

Each module offers transformations from DataFrames to DataFrames, and jobs that take a session and
the folder of input tables. A job that stores something also takes ``out_dir``.
"""
