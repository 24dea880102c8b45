"""Complete jobs over a folder of tables.

Every job takes ``(spark, tables_dir, ...)`` where ``tables_dir`` holds one
``<name>.parquet`` per table, plus keyword parameters with the defaults of the sample
run. Jobs return a DataFrame; those that write (loads, landing, sinks) do their writes
before returning and return what they wrote or a report.
"""
