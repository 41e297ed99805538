"""Complete jobs over a folder of landed tables.

Each public function takes ``(spark, base)``, where ``base`` is the folder
holding the tables as ``<name>.parquet``, and returns a DataFrame.  Jobs
that write a table write it under the session's shared folder and return
what was written, read back.
"""
