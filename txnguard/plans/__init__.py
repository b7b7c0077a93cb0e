"""Composed jobs. Each public job takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` is the folder holding the input tables as ``<name>.parquet``. Jobs that
write tables, models or stream checkpoints do so under the session's shared folder
(``spark.checkpoint.dir``).
"""
