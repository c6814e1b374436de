"""Named queries over a directory of exported tables.

Each query is a function `(spark, data_dir) -> DataFrame` that runs a job or report on the tables at
`<data_dir>/<name>.parquet`. Jobs write to scratch space in the cluster's shared directory, never to `data_dir`.
Each module has a companion `*_sql` module with equivalent DuckDB SQL, which the tests use as a reference.
"""
