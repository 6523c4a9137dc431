"""Jobs and reports for the user-profile history, run against the tables in a data folder.

Each takes ``(spark, data_dir)`` and returns a DataFrame; dates and thresholds are keyword
parameters. Jobs write to a new folder under ``spark.checkpoint.dir`` and never modify the input
tables. The ``sql`` folder contains independent DuckDB queries that define the expected results.
"""
