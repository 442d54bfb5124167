"""Prepare text corpora for training language models: filter, deduplicate, decontaminate, mix and tokenize.

Each operator is a DataFrame transformation in its own module; ``jobs`` applies them to the tables in a directory.
An operator reads only the columns listed in its docstring, so other columns never collide with its intermediate ones.
A single document must fit in one task, but groups of documents, such as a source or a set of duplicates, need not.

Nothing else in the library depends on this package.
"""
