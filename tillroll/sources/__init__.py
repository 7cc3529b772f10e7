"""Sources: Parquet landing tables, JDBC tables, CSV and JSON objects, store API responses
and document tables."""
