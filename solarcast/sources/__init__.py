"""Data sources and sinks: Parquet, JDBC, CSV and the report store."""
