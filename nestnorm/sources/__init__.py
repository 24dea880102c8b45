"""Readers and writers: Parquet tables, landed raw JSON, paged services, JDBC, versioned tables."""
