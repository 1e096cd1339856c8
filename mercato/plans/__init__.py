"""One function per report or job, each taking ``(spark, data_dir)``.

A function reads the tables it needs from ``data_dir`` with their declared schemas and
composes operators. Jobs that write tables write them into a new folder under the
session's checkpoint folder. Beside each function, a ``*_SQL`` constant states the same
result as a DuckDB statement over tables of the same names, used by the tests.
"""
