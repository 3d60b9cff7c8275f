"""Whole jobs.  Each public function takes ``(spark, data_dir)``, reads the input tables
of that folder (``<data_dir>/<table>.parquet``) and returns the result as a DataFrame.
Jobs that write tables put them in a new folder under the session's shared folder
(``spark.checkpoint.dir``) and return the written data read back."""
