"""nestnorm: turn paged, nested JSON documents into checked relational tables on Spark.

The package is organised by role:

* ``functions`` - column expressions (dates, text matching, numbers, arrays).
* ``sources``   - readers and writers: Parquet tables, landed JSON, paged services, JDBC.
* ``operators`` - DataFrame -> DataFrame building blocks (normalize, select, merge, check).
* ``plans``     - complete jobs over a folder of tables, each ``job(spark, tables_dir, ...)``.
* ``streaming`` - Structured Streaming versions of the incremental jobs.

``patents`` holds the one configuration shipped with the library: the schema and table
specs of patent search results.
"""

__version__ = "0.1.0"
