"""Predefined jobs. Each takes a SparkSession and the source table directory, and returns a DataFrame.

Jobs that need only the master table also accept a directory containing a saved copy, so it is built only once.

Jobs that write take an ``output_dir`` and overwrite their previous outputs there. If it is omitted, they use a new
directory under ``spark.checkpoint.dir``. Where a job can be expressed in plain SQL, the query is stored alongside it.
"""
