"""DataFrame transformations. They take DataFrames and labels as arguments and perform no file I/O.

Data may be heavily skewed towards any one contest, unit or source. Only a single document, one contest's list of
units and the list of sources are assumed to fit in one task.
"""
