"""Readers and writers.

Raw files and fetched pages are stored as table rows, so they are decoded on executors like any other data. Readers
never raise on a malformed document. They record the error in a ``problem`` column, which is null for valid documents.
"""
