"""Ready-to-run jobs over a directory of tables: each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs connect sources to operators and provide a default for every parameter. Jobs that write take an
``output`` directory; if it is omitted, they write to scratch storage, which is deleted on application exit.
"""
