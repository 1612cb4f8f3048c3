"""Named queries. Each takes a SparkSession and a directory of tables, and returns a DataFrame.

Queries that write output use a new directory under `spark.checkpoint.dir`. To choose the output
directory, call the underlying job directly.
"""
