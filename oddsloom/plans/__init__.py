"""Predefined jobs that run on a directory of input tables.

Every job has the signature ``job(spark, data_dir)`` and returns a DataFrame. Jobs that write output also accept an
``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Each module has a companion ``_sql``
module with a reference implementation in plain DuckDB SQL, which the tests compare results against.
"""
