"""The library's jobs, exposed as named queries over a data folder with default settings.

Each query takes a SparkSession and the folder path (see `firmline.sources.folder`) and returns a DataFrame. The folder
is never modified: jobs write their output to a new directory under the session's `spark.checkpoint.dir`.

Each module has a companion `_sql` module with reference queries in plain DuckDB SQL. The tests compare their results.
"""
