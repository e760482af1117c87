"""Jobs over stored tables: each public function takes ``(spark, base_dir)`` and returns a DataFrame.

``base_dir`` is the folder that holds the tables as ``<name>.parquet``. Jobs
that must persist results write under the session's shared checkpoint folder
(``spark.checkpoint.dir``) unless an output folder is passed.
"""
