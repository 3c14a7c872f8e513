"""Reading landed tables and writing results: Parquet and JDBC sources, staging and
replacement sinks, schema conformance and ingestion checks."""
