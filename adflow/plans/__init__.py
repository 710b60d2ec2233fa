"""Jobs: each function takes a session and a data folder and returns the job's result.

The folder holds the landed tables as ``{name}.parquet``. Jobs that must persist results write
them under the session's shared work folder (``spark.checkpoint.dir``).
"""
