"""Named queries over a data directory.

Each query takes `(spark, data_dir)` and returns a DataFrame with monetary amounts as doubles. Additional
parameters have defaults. Queries that write tables accept an `out_dir`, which defaults to a new
directory under `spark.checkpoint.dir`.

Most modules have a companion `*_sql` module with the equivalent queries in DuckDB SQL. These serve as
independent reference implementations that the tests compare the Spark results against.
"""
